"""The corpus pipeline over whole small tables and odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_stages(spark, request, which):
    folder = request.getfixturevalue(which)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        counts.append(docs.count())
        if stage is not corpus_pipeline.pack_sequences:
            assert docs.columns == columns, name
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    assert counts[1] > 0.75 * counts[0]
    assert docs.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] == 2048


def test_stages_keep_columns_of_any_name(spark, sf_small):
    """Extra columns named like the ones that stages use inside pass through unchanged; so does an empty table."""
    extra = ["row_key", "row_key_", "mix_source", "mix_size", "mix_copy", "cut_rank", "row", "fp", "group", "n", "part", "id"]
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("*", *[F.concat(F.lit(c), "doc_id").alias(c) for c in extra])
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            table = corpus_pipeline.stored(stage(spark, table, sf_small), "test")
            assert table.columns == docs.columns, name
            for c in extra:
                assert table.where(F.col(c) != F.concat(F.lit(c), "doc_id")).isEmpty(), (name, c)
        assert corpus_pipeline.STAGES[-1][1](spark, table, sf_small).columns[0] == "doc_id"
