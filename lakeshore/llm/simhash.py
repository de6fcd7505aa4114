"""SimHash near-duplicates, linked exactly through vantage-point trees.

Fingerprints are 64 bits wide and link at four or fewer differing bits. The bits are cut
into three blocks, so every linked pair differs by at most one bit in some block. Each block
has a vantage-point tree over the distances of its bits. All nodes of a level share a
vantage point, so a fingerprint finds its leaf without a fitted tree: at each level it lies
inside or outside the median distance. By the triangle inequality one more bit of difference
moves that distance by one at most, so only boundaries that close can part neighbours, and all
other branches are pruned. A fingerprint also visits the leaves beyond, those of the 21 or 22 block
values one bit from its own, however deep the tree is. Leaves are then compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import components, free_name, join_trees, roots_of, settled, with_row_key
from lakeshore.operators.joins import join_groups

BLOCKS = ((0, 21), (21, 21), (42, 22))
#: Fingerprints per leaf to aim at, and above which a leaf is compared in several tasks.
LEAF_ROWS, LEAF_TILE = 1024, 16384
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE = np.arange(8) * 256


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of a text's word shingles, A-Z lower-cased, repeats included, each bit decided by more
    than half of the shingles' XXH64 values (seed 42). Fewer words make one shingle; none give 0."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(words, len(found)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends)), np.uint64, len(ends))
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE).ravel(), minlength=2048).reshape(8, 256)
    bits = (counts @ _BITS).ravel() * 2 > len(ends)
    return int(np.packbits(bits, bitorder="little").view(np.int64)[0])


def fingerprints(text: F.Column, words: int = 4) -> F.Column:
    """The fingerprint of a text column as a signed 64-bit number; a null text counts as empty."""

    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t or b"", words) for t in texts.to_pylist()], pa.int64())

    return of_batch(text.cast("binary"))


def _vantage_points(levels: int) -> np.ndarray:
    return np.random.default_rng(64).integers(0, 2 ** 64, (len(BLOCKS), levels), dtype=np.uint64, endpoint=False)


def leaves(prints: np.ndarray, levels: int, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool]]:
    """Rounds of ``(tree, positions, leaf, home)``. For each tree, first every fingerprint's own leaf, then
    the leaves of higher number that may hold a neighbour within ``most`` bits: a pair meets in the higher leaf."""
    for tree, (first, width) in enumerate(BLOCKS):
        mask, middle = np.uint64(((1 << width) - 1) << first), width // 2
        home, beyond = np.zeros(len(prints), np.int64), np.zeros((width, len(prints)), np.int64)
        bits = (prints >> np.arange(first, first + width, dtype=np.uint64)[:, None]) & np.uint64(1)
        for level, point in enumerate(_vantage_points(levels)[tree]):
            away = np.bitwise_count((prints ^ point) & mask).astype(np.int64)
            home |= (away > middle).astype(np.int64) << level
            # Flipping a bit brings a fingerprint nearer to a point that differs there, and else farther from it.
            differs = bits != (point >> np.arange(first, first + width, dtype=np.uint64)[:, None]) & np.uint64(1)
            beyond |= (away + np.where(differs, -1, 1) > middle).astype(np.int64) << level
        yield tree, np.arange(len(prints)), home, True
        if most >= len(BLOCKS):
            beyond.sort(0)
            new = (beyond > home) & (np.diff(beyond, axis=0, prepend=-1) > 0)
            yield tree, np.nonzero(new)[1], beyond[new], False


def linked_in_leaf(prints: np.ndarray, home: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(fingerprint, one that stands for its group)``, at most one per fingerprint however dense
    the leaf is. Every fingerprint at home in the leaf is compared with every one there."""
    parent = np.arange(len(prints))
    own = np.flatnonzero(home)
    step = max(1, 2_000_000 // len(prints))
    for at in range(0, len(own), step):
        close = np.bitwise_count(prints[own[at:at + step], None] ^ prints[None, :]) <= most
        for k in np.flatnonzero(close.sum(1) > 1):
            join_trees(parent, np.flatnonzero(close[k]))
    roots = roots_of(parent, np.arange(len(prints)))
    linked = roots != np.arange(len(prints))
    return prints[linked], prints[roots[linked]]


def near_fingerprints(prints: DataFrame, most: int = 4) -> DataFrame:
    """Components ``(node, component)`` of distinct fingerprints ``(fp long)`` linked at ``most`` or fewer
    differing bits. Fingerprints without a neighbour are left out.

    The trees deepen with the number of fingerprints, so leaves keep their size, and no fingerprint visits more than 23 leaves of a tree. A leaf that is crowded
    all the same (many different but close fingerprints) is compared in several tasks.
    """
    if most >= 2 * len(BLOCKS):
        raise ValueError("the three trees find neighbours up to five bits away")
    levels = max(0, math.ceil(math.log2(max(1, prints.count()) / LEAF_ROWS)))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy()
            for tree, rows, leaf, home in leaves(fps.view(np.uint64), levels, most):
                yield pa.RecordBatch.from_arrays(
                    [pa.array((tree << 40) | leaf), pa.array(fps[rows]), pa.array(np.full(len(rows), home))],
                    ["leaf", "fp", "home"])

    def link(table: pa.Table) -> pa.Table:
        a, b = linked_in_leaf(table["fp"].to_numpy().view(np.uint64), table["home"].to_numpy(), most)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    routed = prints.select("fp").mapInArrow(route, "leaf long, fp long, home boolean")
    crowded = routed.groupBy("leaf").count().where(f"count > {LEAF_TILE}").select(
        "leaf", F.ceil(F.col("count") / LEAF_TILE).alias("tiles"))
    tiled = routed.join(crowded, "leaf", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1))).select(
        "leaf", "fp", "home", "tiles", F.explode(F.expr("sequence(0, tiles - 1)")).alias("tile")).select(
        "leaf", "tile", "fp", (F.col("home") & (F.pmod(F.xxhash64("fp"), "tiles") == F.col("tile"))).alias("home"))
    return components(tiled.groupBy("leaf", "tile").applyInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                    most: int = 4, key: str | None = None) -> DataFrame:
    """``(fp, id, component_id, group)`` per row of ``docs``; component_id is the smallest id reachable over links,
    group the same for all rows of a component and for no others. ``key`` names a column to carry along.

    Null and blank texts have fingerprint 0 and link like any other; texts of fewer words than a shingle
    make one shingle. Null ids count as the largest. An empty table gives an empty result; other columns
    are ignored. Copies share a fingerprint and are compared once, so their number costs nothing.
    """
    own = [F.col(key)] if key else []
    prints = settled(docs.select(*own, F.col(id_col).alias("id"), fingerprints(F.col(text_col), words).alias("fp")))
    distinct = settled(prints.groupBy("fp").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    linked = settled(distinct.join(near_fingerprints(distinct, most), F.col("fp") == F.col("node"), "left").select(
        "fp", "first", "copies", F.coalesce("component", "fp").alias("group")))
    groups = settled(linked.groupBy("group").agg(F.min("first").alias("component_id"), F.count("*").alias("n")))
    named = settled(join_groups(linked, groups, ["group"], "n").select("fp", "group", "component_id", "copies"))
    return join_groups(prints, named, ["fp"], "copies").drop("copies")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                         most: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id; a null id is the largest, and of rows that
    repeat one of them stays. Null and blank texts are duplicates of each other. All columns are kept, whatever their names, and an
    empty table gives an empty result."""
    rows = with_row_key(docs, key := free_name(docs, "row_key"))
    found = settled(near_duplicates(rows, id_col, text_col, words, most, key))
    place = F.struct(F.col("id").isNull().alias("none"), "id", F.col(key).alias("row"))
    stays = settled(found.groupBy("group").agg(F.min(place).alias("stays"), F.count("*").alias("n")).where("n > 1"))
    gone = join_groups(found, stays, ["group"], "n").where(F.col("stays.row") != F.col(key)).select(key)
    return rows.join(gone, key, "left_anti").drop(key)


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each of the ``documents``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return near_duplicates(docs).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
