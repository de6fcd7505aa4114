"""Exact duplicates by distributed radix partitioning, most significant bytes first.

All texts start in one class per byte length. Each round splits the classes by the
next bytes of their texts; a text alone in its class is done, and so are classes
whose texts have ended. Equality comes from the bytes themselves, never from a digest.
Rounds read ever longer pieces, so even very long copies need few of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import free_name, lower_ascii, settled, stored, with_row_key
from lakeshore.operators.joins import join_groups

FIRST_PIECE = 32
PIECE_GROWTH = 32
#: Bytes of pieces that may be broadcast in one round, for classes that hold many of the rows.
BROADCAST_BYTES = 32_000_000


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", key: str | None = None) -> DataFrame:
    """One row ``(row_key, id, keep_id, group_size, kept)`` per row of ``docs``. ``key`` names a column
    of unique row keys from :func:`~lakeshore.llm.common.with_row_key`, if there is one.

    Texts are equal when identical after lower-casing A-Z only; a null text is an empty
    one, and empty texts equal each other. Of equal texts the row with the largest id
    stays (a null id loses to any other; of rows that repeat an id exactly one stays).
    An empty table gives an empty result. Other columns are ignored.

    A class of copies is only ever counted (combined inside each task first). The counts of the
    few largest classes are broadcast, so copies that make up a third of the corpus stay spread out.
    """
    rows = (docs if key else with_row_key(docs, key := free_name(docs, "row_key"))).select(
        F.col(key).alias("row_key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    text = lower_ascii(F.col("text")).cast("binary")
    open_ = rows.select("row_key", "id", text.alias("rest")).withColumn(
        "part", F.struct(F.lit(0).cast("long").alias("file"), F.octet_length("rest").cast("long").alias("row")))
    width, ended = FIRST_PIECE, []
    while True:
        pieces = open_.select("row_key", "id", "part", F.substring("rest", 1, width).alias("piece"),
                              F.expr(f"substring(rest, {width + 1})").alias("rest"))
        split = settled(pieces.groupBy("part", "piece").agg(
            F.count("*").alias("n"), F.max(F.struct("id", "row_key")).alias("keep")).where("n > 1"))
        shared = stored(join_groups(pieces, split, ["part", "piece"], "n", share=max(0.001, width / BROADCAST_BYTES)).select(
            "row_key", "id", "rest", F.col("keep.row_key").alias("part"), F.col("keep.id").alias("keep_id"), "n"),
            "equal-texts")
        ended.append(shared.where(F.octet_length("rest") == 0))
        open_ = shared.where(F.octet_length("rest") > 0).select("row_key", "id", "rest", "part")
        if open_.isEmpty():
            break
        width *= PIECE_GROWTH
    copies = ended[0]
    for more in ended[1:]:
        copies = copies.union(more)
    copies = copies.select("row_key", "keep_id", F.col("n").alias("group_size"), F.col("part").alias("keeper"))
    return rows.select("row_key", "id").join(copies, "row_key", "left").select(
        "row_key", "id", F.when(F.col("keeper").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("keeper") == F.col("row_key"), F.lit(True)).alias("kept"))


def drop_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another, staying row repeats, as :func:`equal_texts` tells. All columns are kept,
    whatever their names."""
    rows = with_row_key(docs, key := free_name(docs, "row_key"))
    gone = equal_texts(rows, id_col, text_col, key).where("not kept").select(F.col("row_key").alias(key))
    return rows.join(gone, key, "left_anti").drop(key)


def exact_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stays for each text of ``documents``, with the SHA-256 of the normalised text."""
    docs = with_row_key(spark.read.parquet(f"{source_dir}/documents.parquet"), "row_key")
    digests = docs.select("row_key", F.sha2(lower_ascii(F.col("text")), 256).alias("text_sha256"))
    return equal_texts(docs, key="row_key").join(digests, "row_key").select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")
