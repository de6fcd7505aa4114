"""Helpers the corpus operators share: stable row keys, stored intermediate tables,
links gathered inside one block of rows, and connected components over all links."""

from __future__ import annotations

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.session import new_run_folder, scratch_root

#: ASCII white space separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the shared scratch folder and read it back. This cuts the
    lineage, and a lost executor takes nothing with it."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def settled(df: DataFrame) -> DataFrame:
    """A reliable checkpoint for narrow tables. Spark removes its files once unused if ``spark.cleaner.referenceTracking.cleanCheckpoints``
    is on, which :func:`lakeshore.session.get_session` sees to."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def with_row_key(df: DataFrame, key: str) -> DataFrame:
    """Add a key that names each row for good: its file and its place in that file.

    Unlike a running number it does not depend on how a scan is split, so two scans
    agree. A frame that does not come straight from files is stored first.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return df.select("*", place.alias(key))
    except AnalysisException:
        return stored(df, "rows").select("*", place.alias(key))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def roots_of(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The root of each node in a forest given by parent pointers."""
    found = parent[nodes]
    while not np.array_equal(found, above := parent[found]):
        found = above
    return found


def join_trees(parent: np.ndarray, nodes: np.ndarray) -> None:
    """Merge the trees of all nodes into the one with the smallest root."""
    roots = roots_of(parent, nodes)
    least = roots.min()
    if roots.max() != least:
        parent[roots] = least
    parent[nodes] = least


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``(a long, b long)``: a row ``(node, component)``
    for every linked node, component being the smallest node reachable.

    Alternates the large-star and small-star steps, each a grouped minimum with a join,
    until the links are stars around their smallest node. Every round is a distributed
    shuffle over at most as many links as came in; nothing is gathered in one place.
    """
    stars = settled(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
            F.struct(F.col("a").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        stars = settled(small.where("a <> b").distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def lower_ascii(text) -> F.Column:
    """Lower-case A-Z only; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def drawn_rows(rows: DataFrame, most: int) -> DataFrame:
    """A sample of at most ``most`` rows, drawn by a hash of their columns, so that reruns agree. Only hashes
    are ranked; the rows themselves stay where they are."""
    drawn = rows.withColumn("drawn", F.xxhash64(*rows.columns))
    last = drawn.select("drawn").orderBy("drawn").limit(most).agg(F.max("drawn")).first()[0]
    return drawn.where(F.col("drawn") <= F.lit(last)).limit(most)


def held_out(id_col: str) -> F.Column:
    """Whether a row is kept from training, to test on: a quarter of all ids, by CRC-32."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


__all__ = ["WORD_PATTERN", "components", "drawn_rows", "free_name", "held_out", "join_trees", "lower_ascii", "roots_of", "settled", "stored",
           "with_row_key"]
