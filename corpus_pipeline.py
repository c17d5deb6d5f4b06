"""A training corpus from raw documents: rate, deduplicate, decontaminate, mask, pack.

Each stage takes all documents that the one before it left. ``run`` writes every stage's
result to the shared checkpoint folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import decontamination, ngram_join, personal_data, quality_model
from tradelens.llm.queries import pack_documents
from tradelens.llm.storage import written


def _row_number(docs: DataFrame) -> Column:
    """Tells rows apart by id and text, as ids may be missing or shared."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _numbered(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` under their row numbers."""
    return docs.select(_row_number(docs).alias("row"), "doc_id", "text")


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose row numbers ``kept`` lists."""
    kept = kept.select(F.col("row").alias("kept_row")).distinct()
    return docs.join(kept, _row_number(docs) == kept["kept_row"], "left_semi")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier holds for poor or toxic."""
    rated = quality_model.rated_texts(_numbered(docs), spark.read.parquet(f"{sf_dir}/labels.parquet"), row_column="row")
    return _only(docs, rated.where("kept"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, whether it has an id or not."""
    groups = ngram_join.similar_documents(_numbered(docs), id_column="row")
    return _only(docs, groups.where("row = component_id")).dropDuplicates(["doc_id", "text"])


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.contaminated_words(_numbered(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column="row")
    return _only(docs, found.where("n_hit = 0"))


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    masked = personal_data.masked(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document, as token ids, in training sequences of 2048 tokens."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram similarity join", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("personal data", masked_documents),
    ("best-fit packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
