"""From landed documents to training sequences, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame that is stored before
the next one starts, so a failed stage can be run again from its input. All but the last
keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.llm.common import stored
from lakeshore.llm.exact_duplicates import drop_equal_texts
from lakeshore.llm.mixing import mixed_rows
from lakeshore.llm.packing import default_tokenizer, pack_documents
from lakeshore.llm.quality import keep_good, quality_model
from lakeshore.llm.simhash import drop_near_duplicates


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop what the quality classifier, trained on ``labels``, rejects."""
    return keep_good(docs, quality_model(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_equal_texts(docs)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints link."""
    return drop_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Bring the sources to their target weights, repeating or leaving out whole documents."""
    return mixed_rows(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good_documents),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_similar_documents),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
