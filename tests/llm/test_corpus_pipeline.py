"""The corpus pipeline, stage by stage, on rows whose ids are missing or shared."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline as pipeline
from tests.llm.conftest import sentence


@pytest.fixture(scope="module")
def tables(spark, documents, tmp_path_factory) -> str:
    """Labels and a benchmark whose one item is the start of text 2."""
    folder = str(tmp_path_factory.mktemp("tables"))
    item = " ".join(documents.where("doc_id = 2").first()["text"].split(" ")[:15])
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.range(10).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic").write.parquet(f"{folder}/labels.parquet")
    documents.write.parquet(f"{folder}/documents.parquet")
    return folder


def rows(df) -> list[tuple]:
    return sorted((-1 if r["doc_id"] is None else r["doc_id"], r["text"] or "") for r in df.collect())


def test_rows_are_judged_one_by_one(spark, documents, tables):
    clean, leaked = (documents.where(f"doc_id = {i}").first()["text"] for i in (1, 2))
    docs = spark.createDataFrame([(None, clean), (None, leaked), (5, clean + " more"), (5, leaked)], "doc_id long, text string")
    assert rows(pipeline.uncontaminated_documents(spark, docs, tables)) == [(-1, clean), (5, clean + " more")]
    # Made-up insults in some texts, two of which share an id, or its absence, with clean ones.
    plain = documents.where("doc_id < 40").select("doc_id", "text").union(docs)
    toxic = plain.where("doc_id < 20").selectExpr("CASE doc_id WHEN 1 THEN NULL WHEN 2 THEN 5 ELSE doc_id + 100 END AS doc_id",
                                                  "concat(text, ' you idiot, worthless loser') AS text")
    assert rows(pipeline.good_documents(spark, plain.union(toxic), tables)) == rows(plain)


def test_one_of_each_group_stays(spark, documents, tables, texts):
    import random
    other = sentence(random.Random(9), 80)
    docs = spark.createDataFrame([(None, texts[1][1]), (5, texts[1][1]), (5, other), (5, other), (6, other + " end"), (None, None), (7, "")],
                                 "doc_id long, text string")
    found = rows(pipeline.distinct_documents(spark, docs, tables))
    assert len(found) == 4 and {t[:20] for _, t in found} == {"", other[:20], texts[1][1][:20]}


def test_whole_pipeline(spark, tables, ranks):
    packed = pipeline.run(spark, tables).collect()
    assert packed and all(r["length"] == len(r["ids"]) // 4 for r in packed)
    assert all(np.frombuffer(r["ids"], dtype="<u4").max() <= 50256 for r in packed)
    assert 2 not in {r["doc_id"] for r in packed}
