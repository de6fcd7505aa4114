"""Text quality by a factorisation machine.

A document is a sparse vector: its hashed words (by relative frequency) and statistics of
its structure. The machine adds a linear part to the interactions of all pairs of features,
whose weights are inner products of short factor vectors. Pairs are never formed: the sum
over pairs is half the difference between the square of the summed factors and the sum of
their squares, so a text is scored in time linear in its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import drawn_rows, held_out

WORD_BUCKETS, FACTORS = 1 << 15, 6
#: At most this many labelled rows train the model; they are drawn by a hash.
TRAINING_ROWS = 12_000
#: Words whose bucket a task remembers.
CACHED_WORDS = 500_000
#: A document counts as good from this score on.
GOOD = 0.7

STATISTICS = 12
_ALPHA, _UPPER, _DIGIT, _SPACE, _END = (np.zeros(256, bool) for _ in range(5))
_ALPHA[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER[range(65, 91)] = True
_DIGIT[range(48, 58)] = True
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_END[[33, 44, 46, 58, 59, 63]] = True


class WordBuckets(dict):
    """Hash bucket of each word; remembered, for most words come again."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        bucket = self[word] = xxhash.xxh32_intdigest(word) % WORD_BUCKETS
        return bucket


def features(text: bytes, buckets: WordBuckets) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text: word buckets, then statistics, each about 0 to 1."""
    words = text.split()
    n, size = max(1, len(words)), max(1, len(text))
    ids = np.fromiter(map(buckets.__getitem__, words), np.int64, len(words))
    found, counts = np.unique(ids, return_counts=True)
    shares = counts / n
    counted = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters = counted[_ALPHA].sum()
    marks = len(text) - letters - counted[_DIGIT].sum() - counted[_SPACE].sum()
    statistics = np.array([
        1.0, np.log1p(len(words)) / 10, min(1.0, size / n / 20), len(found) / n, counted[_UPPER].sum() / max(1, letters),
        counted[_DIGIT].sum() / size, marks / size, (marks - counted[_END].sum()) / size,
        (ids[1:] == ids[:-1]).mean() if len(ids) > 1 else 0.0, shares.max(initial=0.0),
        min(1.0, (counted[46] + counted[33] + counted[63]) / n), min(1.0, counted[10] / n)])
    return np.concatenate((found, WORD_BUCKETS + np.arange(STATISTICS))), np.concatenate((np.sqrt(shares), statistics))


@dataclass
class FactorisationMachine:
    """Linear weights and factor vectors of all features."""

    linear: np.ndarray
    factors: np.ndarray

    def score(self, ids: np.ndarray, values: np.ndarray) -> float:
        """Probability of label 1."""
        weighted = self.factors[ids] * values[:, None]
        pairs = (weighted.sum(0) ** 2 - (weighted ** 2).sum(0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.linear[ids] @ values + pairs, -30, 30))))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 8, rate: float = 0.1,
        decay: float = 1e-5, seed: int = 3) -> FactorisationMachine:
    """Train by stochastic gradient descent with a step size per weight (AdaGrad)."""
    rng = np.random.default_rng(seed)
    size = WORD_BUCKETS + STATISTICS
    model = FactorisationMachine(np.zeros(size), rng.normal(0, 0.02, (size, FACTORS)))
    seen_linear, seen_factors = np.full(size, 1e-4), np.full((size, FACTORS), 1e-4)
    for _ in range(epochs):
        for k in rng.permutation(len(rows)):
            ids, values = rows[k]
            error = model.score(ids, values) - labels[k]
            if abs(error) < 1e-2:
                continue
            factors = model.factors[ids]
            step = error * values + decay * model.linear[ids]
            steps = error * (values[:, None] * (values @ factors) - factors * (values ** 2)[:, None]) + decay * factors
            seen_linear[ids] += step ** 2
            seen_factors[ids] += steps ** 2
            model.linear[ids] -= rate * step / np.sqrt(seen_linear[ids])
            model.factors[ids] -= 0.3 * rate * steps / np.sqrt(seen_factors[ids])
    return model


def train_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality",
                  most_rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on labelled rows (labels 0 and 1; rows with a null label are left out).

    Of more than ``most_rows`` rows a sample of that size trains, drawn by a hash. Spark
    tasks extract the features; the driver sees the features of the sample only. Without any labels
    every text scores about one half.
    """

    @F.arrow_udf("struct<ids: array<int>, weights: array<float>>")
    def extract(texts: pa.Array) -> pa.Array:
        buckets = WordBuckets()
        both = [features(t or b"", buckets) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([i.astype("i4") for i, _ in both], pa.list_(pa.int32())),
             pa.array([w.astype("f4") for _, w in both], pa.list_(pa.float32()))], ["ids", "weights"])

    rows = drawn_rows(labelled.where(F.col(label_col).isNotNull()), most_rows)
    got = rows.select("drawn", F.col(label_col).cast("int").alias("label"),
                      extract(F.col(text_col).cast("binary")).alias("x")).toArrow()
    order = np.lexsort((got["label"].to_numpy(), got["drawn"].to_numpy()))
    if not len(got):
        return fit([], np.array([]))
    column = got["x"].combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    ids, weights = column.field("ids"), column.field("weights")
    return fit([(ids[k].values.to_numpy(), weights[k].values.to_numpy()) for k in order.tolist()], got["label"].to_numpy()[order])


def quality_score(text: F.Column, model: FactorisationMachine) -> F.Column:
    """Score of a text column, 0 to 1, higher for better texts. A null text counts as empty; empty texts
    get a score too."""
    machine = FactorisationMachine(model.linear.astype("f4"), model.factors.astype("f4"))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buckets = WordBuckets()
        for texts in batches:
            yield pa.array([machine.score(*features(t or b"", buckets)) for t in texts.to_pylist()], pa.float64())

    return score(text.cast("binary"))


def quality_model(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Train on labelled documents that are not held out. The sample is drawn from the labels, so that no text is
    shuffled: at most ``most_rows`` ids and labels go to every task."""
    known = labels.where(F.col("quality").isNotNull() & ~held_out("doc_id")).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    drawn = drawn_rows(known, most_rows).select("doc_id", "quality")
    return train_quality(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), most_rows=most_rows)


def keep_good(docs: DataFrame, model: FactorisationMachine, text_col: str = "text", least: float = GOOD) -> DataFrame:
    """``docs`` without the rows that score below ``least``."""
    return docs.where(quality_score(F.col(text_col), model) >= least)


def document_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of each of the ``documents``, learned from the part of ``labels`` that is not held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = quality_model(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_score(F.col("text"), model).alias("score")).select(
        "doc_id", "held_out", "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
