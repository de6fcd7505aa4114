"""Near-duplicate embeddings by tiled comparison in principal-component order.

Vectors are turned so that their leading dimensions carry the most variance, and compared
tile by tile. A comparison adds up the leading dimensions first. What the remaining ones
can still add is at most the product of the two suffix norms, so a pair is dropped as soon
as its cosine cannot reach the threshold; few pairs are ever computed in full. Tiles follow
the first component, and two tiles too far apart on it are not compared at all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import components, drawn_rows, join_trees, roots_of, settled

#: Vectors per tile, and rows that the rotation is fitted on (a sample drawn by hash; the
#: rotation only affects speed, never which pairs link).
TILE_ROWS, SAMPLE_ROWS = 8192, 20_000
#: Dimensions after which the bound is tested.
STOPS = (16, 32, 64, 128, 256, 512)
#: Rounding room of the bound; pairs within it are decided by the full product.
SLACK = 1e-5


#: Pairs looked at in one go.
BLOCK_PAIRS = 500_000


def rotation(sample: np.ndarray) -> np.ndarray:
    """Principal axes of unit vectors, largest variance first."""
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1]


def close_pairs(a: np.ndarray, b: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``a`` and ``b`` whose cosine may reach ``least``, in blocks. Both hold rotated unit vectors. Sums are kept in
    single precision, so pairs within the rounding room of ``least`` come too."""
    stops = [*(k for k in STOPS if k < a.shape[1]), a.shape[1]]
    left_a, left_b = ([np.sqrt((x[:, k:] ** 2).sum(1)).astype("f4") for k in stops] for x in (a, b))
    a, b = a.astype("f4"), b.astype("f4")
    # With the suffix norm as one more dimension, the product of the leading ones is the bound itself.
    lead_a, lead_b = (np.column_stack((x[:, :stops[0]], left[0])) for x, left in ((a, left_a), (b, left_b)))
    step = max(1, BLOCK_PAIRS // len(b))
    for at in range(0, len(a), step):
        row, column = np.divmod(np.flatnonzero(lead_a[at:at + step] @ lead_b.T >= least - SLACK), len(b))
        row += at
        so_far = np.einsum("ij,ij->i", a[row, :stops[0]], b[column, :stops[0]])
        for k in range(1, len(stops)):
            so_far = so_far + np.einsum("ij,ij->i", a[row, stops[k - 1]:stops[k]], b[column, stops[k - 1]:stops[k]])
            reach = so_far + left_a[k][row] * left_b[k][column] >= least - SLACK
            row, column, so_far = row[reach], column[reach], so_far[reach]
        yield row, column


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    parts = [np.asarray(c.flatten(), "f8") for c in column.chunks]
    return np.concatenate(parts).reshape(len(column), -1)


def linked_vectors(vectors: DataFrame, least: float) -> DataFrame:
    """``(node, root, links)`` for distinct vectors ``(node, vector, n)`` with a partner; ``links`` counts the
    partners (n times each), ``root`` is another node of the same group. A node may come up several times.

    Every row goes to each tile pair it takes part in. A pair of tiles returns a row per vector at most, however
    many pairs link.
    """
    sample = _matrix(drawn_rows(vectors.select("node", "vector"), SAMPLE_ROWS).select("vector").toArrow()["vector"])
    axes = rotation(unit(sample))
    tiles = math.ceil(vectors.count() / TILE_ROWS)
    cuts = np.quantile(unit(sample) @ axes[:, 0], np.arange(1, tiles) / tiles)
    ends = np.concatenate(([-np.inf], cuts, [np.inf]))
    apart = math.sqrt(2 - 2 * least) + SLACK  # unit vectors at that cosine are no further apart, on any axis
    partners = [np.flatnonzero((ends[:-1] <= ends[k + 1] + apart) & (ends[1:] >= ends[k] - apart)) for k in range(tiles)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            tile = np.searchsorted(cuts, unit(_matrix(pa.chunked_array([batch["vector"]]))) @ axes[:, 0])
            rows = np.repeat(np.arange(len(batch)), [len(partners[t]) for t in tile])
            own, other = tile[rows], np.concatenate([partners[t] for t in tile])
            for at in range(0, len(rows), 4096):
                part = slice(at, at + 4096)
                low, high = np.minimum(own, other)[part], np.maximum(own, other)[part]
                yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high), pa.array(own[part] == low),
                                                  *batch.take(pa.array(rows[part])).columns],
                                                 ["low", "high", "is_low", *batch.schema.names])

    def compare(table: pa.Table) -> pa.Table:
        exact = unit(_matrix(table["vector"]))
        node, n, low = (table[c].to_numpy() for c in ("node", "n", "is_low"))
        same = table["low"][0] == table["high"][0]
        a, b = np.flatnonzero(low), np.arange(len(low)) if same else np.flatnonzero(~low)
        turned, parent, links = exact @ axes, np.arange(len(node)), np.zeros(len(node), np.int64)
        for row, column in close_pairs(turned[a], turned[b], least) if len(a) and len(b) else ():
            row, column = a[row], b[column]
            real = (np.einsum("ij,ij->i", exact[row], exact[column]) >= least) & (row != column)
            row, column = row[real], column[real]
            np.add.at(links, row, n[column])
            if not same:
                np.add.at(links, column, n[row])
            first = np.flatnonzero(np.diff(row, prepend=-1))
            for start, stop in zip(first, [*first[1:], len(row)]):
                join_trees(parent, np.append(column[start:stop], row[start]))
        found = np.flatnonzero(links)
        return pa.table({"node": node[found], "root": node[roots_of(parent, found)], "links": links[found]})

    dealt = vectors.select("node", "vector", "n").mapInArrow(
        deal, "low long, high long, is_low boolean, node long, vector array<float>, n long")
    return dealt.groupBy("low", "high").applyInArrow(compare, "node long, root long, links long")


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9) -> DataFrame:
    """``(id, n_links, component_id, kept)`` per row: how many other rows it links with directly, the smallest id
    reachable by links, and whether that is its own.

    Cosines are computed in double precision. Vectors that are null, empty or zero, or hold null or non-finite
    components, link with nothing. Vectors of different lengths do not link; each length is compared by itself.
    Rows that repeat link with each other. An empty table gives an empty result; other columns are ignored.
    Equal vectors are compared once, so a very common vector costs no more than a rare one.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = rows.where(F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0))
    lengths = [r.k for r in sound.groupBy(F.size("vector").alias("k")).count().where("count > 1").orderBy("k").collect()]
    if not lengths:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    distinct = settled(sound.groupBy("vector").agg(
        F.count("*").alias("n"), F.min("id").alias("id")).withColumn("node", F.monotonically_increasing_id()))
    linked = settled(reduce(DataFrame.union, [linked_vectors(distinct.where(F.size("vector") == k), least) for k in lengths]))
    groups = components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = distinct.join(groups, "node", "left").join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    firsts = named.where("component is not null").groupBy("component").agg(F.min("id").alias("first"))
    found = named.join(firsts, "component", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("first", "id").alias("component_id"))
    out = rows.join(found, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))


def near_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of all ``embeddings`` at cosine 0.9 or more."""
    found = near_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return found.withColumnRenamed("id", "vec_id")
