"""The corpus pipeline as a whole, and each of its stages on rows with odd columns and values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def corpus(spark, make_docs, tmp_path_factory):
    """Eight documents: good, nearly the same, copied, leaked, with a credential, poor, empty and missing text."""
    text = lambda seed: " ".join(f"{'abcdefgh'[(i * seed) % 8]}{(i * i * seed) % 997}word" for i in range(150))
    leak = text(5) + " the capital of the country is the city on the river bank"
    # The credential is made up for the test.
    texts = [text(1), f"{text(1)} end", text(1), leak, f"{text(3)} password = Zq8wLm2xPv7n", "spam " * 200, "", None]
    folder = str(tmp_path_factory.mktemp("corpus"))
    make_docs(*texts).write.parquet(f"{folder}/documents.parquet")
    bench = [("q", "The capital of the country is the city on the river bank")]
    spark.createDataFrame(bench, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_pipeline_keeps_good_documents_once(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus)
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert len(kept) == 2 and 5 in kept and kept < {1, 2, 3, 5}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_clashing_columns_and_repeated_rows(spark, corpus, name, stage):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    docs = docs.unionByName(docs)
    for column in ("_id", "_key", "id", "key", "row", "live", "component"):
        docs = docs.withColumn(column, F.lit("kept"))
    found = stage(spark, docs, corpus)
    assert found.count() > 0
    if name != corpus_pipeline.STAGES[-1][0]:
        assert found.columns == docs.columns and found.where("_id != 'kept' OR row != 'kept'").isEmpty()
    assert stage(spark, docs.limit(0), corpus).count() == 0
