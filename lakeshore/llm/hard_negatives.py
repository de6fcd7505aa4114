"""Hard negatives for contrastive training, mined by slots of scores.

An anchor's positives are the rows of its label that score highest with it. The negatives of
a positive are the highest-scoring rows of other labels that do not beat it, but come near it.
Such windows overlap, so they are not searched one by one: the positives' scores, as upper
limits, split the scale into disjoint slots, and each slot keeps its few best rows. Tasks keep
them for the rows they hold, and a shuffle of those few finds the best of all. Going down from
a positive's own slot, the best rows of all lower slots in turn are then what its window holds.

Every anchor is compared with every row. Anchors go to the tasks in blocks of bounded size, and
each block takes two passes over the table, one for the positives and one for the negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import settled

#: Bytes of anchors that go to all tasks together, and products computed in one go.
BLOCK_BYTES, BLOCK_PRODUCTS = 16_000_000, 2_000_000
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
TOPS = "anchor long, slot int, score long, id long"


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows that hold whole numbers. Beyond 2^53 they are computed as
    integers of any size; what no long can hold becomes the nearest long."""
    if not len(a) or not len(b):
        return np.zeros((len(a), len(b)))
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2 ** 53:
        return a @ b.T
    exact = np.frompyfunc(int, 1, 1)
    return np.clip(exact(a) @ exact(b).T, LEAST, MOST).astype(np.int64)


class SlotTops:
    """The best ``keep`` scores of each slot of each anchor, over all rows seen so far. A slot spans the scores from
    ``lower`` to ``upper``; once it is full, its last score becomes its lower limit, so later rows rarely get in."""

    def __init__(self, lower: np.ndarray, upper: np.ndarray, keep: int):
        self.lower, self.upper, self.keep = lower.copy(), upper, keep
        self.found = np.empty((4, 0), np.int64)  # anchor, slot, score, id

    def add(self, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` and ``fits``, whether the two may go together, have a row per anchor and a column per id."""
        new = [self.found]
        for slot in range(self.upper.shape[1]):
            anchor, row = np.nonzero(fits & (scores <= self.upper[:, slot, None]) & (scores >= self.lower[:, slot, None]))
            new.append(np.stack((anchor, np.full(len(row), slot), scores[anchor, row].astype(np.int64), ids[row])))
        found = np.concatenate(new, 1)
        if found.shape[1] == self.found.shape[1]:
            return
        found = found[:, np.lexsort((found[3], ~found[2], found[1], found[0]))]
        group = found[0] * self.upper.shape[1] + found[1]
        first = np.flatnonzero(np.diff(group, prepend=-1))
        place = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
        self.found = found[:, place < self.keep]
        last = found[:, place == self.keep - 1]
        self.lower[last[0], last[1]] = last[2]


def _scaled(vectors: pa.Array, scale: float) -> np.ndarray:
    components = np.asarray(vectors.flatten(), "f8")
    return np.floor(components.reshape(len(vectors), len(components) // max(1, len(vectors))) * scale)


def _tops(rows: DataFrame, anchors: pa.Table, lower: np.ndarray, upper: np.ndarray, same: bool, keep: int,
          scale: float) -> DataFrame:
    """The best ``keep`` of all ``rows`` in each slot of each anchor, of the anchor's label or of all others."""
    mine = _scaled(anchors["vector"].combine_chunks(), scale)
    key, own_id, own_label = (anchors[c].to_numpy() for c in ("anchor", "id", "label"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops, step = SlotTops(lower, upper, keep), 64
        for batch in batches:
            ids, labels, theirs = batch["id"].to_numpy(), batch["label"].to_numpy(), _scaled(batch["vector"], scale)
            at = 0
            while at < len(ids):
                part = slice(at, at + step)
                alike = own_label[:, None] == labels[part]
                fits = alike & (own_id[:, None] != ids[part]) if same else ~alike
                tops.add(products(mine, theirs[part]), fits, ids[part])
                at, step = at + step, min(2 * step, max(64, BLOCK_PRODUCTS // max(1, len(mine))))
        anchor, slot, score, found = tops.found
        yield pa.RecordBatch.from_arrays([pa.array(key[anchor]), pa.array(slot.astype("i4")), pa.array(score), pa.array(found)],
                                         ["anchor", "slot", "score", "id"])

    best = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return rows.mapInArrow(search, TOPS).withColumn("place", F.row_number().over(best)).where(F.col("place") <= keep)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: float = 256.0) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``, all numbers whole.

    Scores are inner products of the components times ``scale``, rounded down; higher ones come first, ties by the
    smaller id. An anchor has up to ``positives`` rows of its label as positives. Each of them gets up to ``negatives``
    rows of other labels that score no higher than it and at least ``least_percent`` of its score, ranked from 1.
    A positive without any has no row, nor has one with a negative score.

    Rows with a null id or label, or with a vector that is null, empty or holds null or non-finite components, take no
    part. Vectors of different lengths are not compared. No row with the anchor's id is its positive; other rows that
    repeat count as often as they come. An empty table gives an empty result; other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("is_anchor"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & ~bad)
    anchors = settled(sound.where("is_anchor").select("id", "label", "vector", F.monotonically_increasing_id().alias("anchor")))
    found = [_block_negatives(sound.where(F.size("vector") == size), anchors.where(
                 (F.size("vector") == size) & (F.pmod(F.xxhash64("anchor"), F.lit(blocks)) == block)),
                 positives, negatives, least_percent, scale)
             for size, count in anchors.groupBy(F.size("vector")).count().collect()
             for blocks in [math.ceil(count * size * 8 / BLOCK_BYTES)] for block in range(blocks)]
    if not found:
        return anchors.select(*[F.lit(0).cast(kind).alias(name) for name, kind in (
            ("anchor_id", "long"), ("positive_id", "long"), ("rank", "int"), ("negative_id", "long"),
            ("positive_score", "long"), ("negative_score", "long"))])
    return reduce(DataFrame.union, found)


def _block_negatives(rows: DataFrame, anchors: DataFrame, positives: int, negatives: int, least_percent: int,
                     scale: float) -> DataFrame:
    """The result for one block of anchors, which is small enough for every task to hold."""
    rows, block = rows.select("id", "label", "vector"), anchors.toArrow()
    size = len(block)
    near = settled(_tops(rows, block, np.full((size, 1), LEAST), np.full((size, 1), MOST), True, positives, scale).select(
        "anchor", (F.col("place") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    limits = near.toArrow()
    place = np.argsort(block["anchor"].to_numpy())
    anchor = place[np.searchsorted(block["anchor"].to_numpy(), limits["anchor"].to_numpy(), sorter=place)]
    upper = np.full((size, positives + 1), LEAST)
    upper[anchor, limits["slot"].to_numpy()] = limits["positive_score"].to_numpy()
    # A slot begins above the next positive's score, and no window reaches below its share of the positive's own.
    share = -(-np.maximum(upper[:, :-1], 0).astype(object) * least_percent // 100)
    lower = np.maximum(upper[:, 1:] + (upper[:, 1:] > LEAST), share.astype(np.int64))
    tops = _tops(rows, block, lower, upper[:, :-1], False, negatives, scale)
    by_anchor = tops.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct(
        "slot", F.col("place"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score")))).alias("tops"))
    in_reach = F.slice(F.filter("tops", lambda x: x["slot"] >= F.col("slot")), 1, negatives)
    wide = "decimal(28,0)"
    close = F.filter(in_reach, lambda x: x["negative_score"].cast(wide) * 100 >= F.col("positive_score").cast(wide) * least_percent)
    ids = anchors.select("anchor", F.col("id").alias("anchor_id"))
    return settled(near.join(by_anchor, "anchor").join(ids, "anchor").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(close).alias("at", "found")).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), "found.negative_id", "positive_score", "found.negative_score"))
