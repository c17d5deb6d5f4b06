"""Ready-made jobs over the tables documents, embeddings, pages, benchmark, labels and conversations."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import (archives, chat, decontamination, filter_audit, mixing, ngram_join, packing, personal_data, quality_model,
                           quality_rules, repeated_bytes, vector_codes)
from tradelens.llm.storage import written
from tradelens.session import work_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return ngram_join.similar_documents(_table(spark, tables_dir, "documents"), width=4, percent=85)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"))


def pack_documents(documents: DataFrame, with_ids: bool = False) -> DataFrame:
    """Packed pieces of ``documents`` with a checksum of their token ids, and the ids themselves on request."""
    pieces = packing.token_pieces(documents, _ranks()).withColumn("ids_crc32", F.crc32("ids"))
    ids = ["ids"] if with_ids else []
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", "ids_crc32", *ids)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *ids)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words and items that it shares with the benchmark."""
    found = decontamination.contaminated_words(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its repeated strings of 200 bytes."""
    found = repeated_bytes.remove_repeated_bytes(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its record in freshly written archives has it."""
    folder = work_path(spark, "archives")
    archives.write_archives(_table(spark, tables_dir, "pages"), folder)
    return archives.read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def rated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text counts and whether the quality rules keep it."""
    return quality_rules.rated_texts(_table(spark, tables_dir, "documents"))


def dialogues_by_speaker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as training text for each of its participants."""
    return chat.rotated_dialogues(_table(spark, tables_dir, "conversations"))


def classified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its chance of being poor or toxic."""
    return quality_model.rated_texts(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the personal data found in it."""
    found = personal_data.with_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def audited_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order and at every step."""
    return filter_audit.audited_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of half as many words again takes."""
    return mixing.mixed_documents(_table(spark, tables_dir, "documents"))


def coded_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as 16 codes, with its error and that of its label."""
    coded, books = vector_codes.coded_vectors(_table(spark, tables_dir, "embeddings"))
    coded = written(coded, "coded-vectors")
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(int(x)) for x in books.flat).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
