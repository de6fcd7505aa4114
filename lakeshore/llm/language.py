"""Language identification from averaged hashed subwords.

A text is the average of the embeddings of its subwords: all sequences of two to four bytes
inside a word or at its ends, hashed into a table. A linear softmax on top names the
language. Both are trained together by stochastic gradient descent. A temperature fitted
on texts kept from training makes the scores honest, and a threshold on them marks texts
whose language is unsure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import drawn_rows, held_out

BUCKETS, DIMENSIONS = 1 << 16, 16
LENGTHS = (2, 3, 4)
#: At most this many rows train the model, with their whole texts.
TRAINING_ROWS = 4_000
#: Share of right answers that texts with a sure language should have at least.
SURE = 0.99
#: Bytes hashed at once.
BLOCK = 1 << 20
UNDETERMINED = "und"

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
#: Anything but letters separates words: digits and marks say nothing about a language.
_FOLD[[*range(0, 65), *range(91, 97), *range(123, 128)]] = 32


def subwords(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of all subwords, in blocks that overlap so that none is lost or counted twice."""
    reach = max(LENGTHS) - 1
    padded = b" " + text + b" "
    for at in range(0, max(1, len(padded) - 1), BLOCK):
        codes = _FOLD[np.frombuffer(padded[at:at + BLOCK + reach], np.uint8)]
        if len(codes) < 4:
            codes = np.concatenate((codes, np.full(4 - len(codes), 32, np.uint32)))
        letter = codes != 32
        # White space may stand at the ends of a subword only.
        whole = {2: letter[:-1] | letter[1:], 3: letter[1:-1], 4: letter[1:-2] & letter[2:-1]}
        mixed = codes
        for length in LENGTHS:
            mixed = mixed[:-1] * np.uint32(0x01000193) ^ codes[length - 1:]
            found = mixed[:BLOCK][whole[length][:BLOCK]]
            yield ((found ^ (found >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.int64)


def has_letter(text: F.Column) -> F.Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


@dataclass
class LanguageModel:
    """Embedding table, softmax weights, languages and temperature."""

    languages: list[str]
    embedding: np.ndarray
    softmax: np.ndarray
    temperature: float = 1.0
    sure_from: float = 0.0

    def table(self) -> np.ndarray:
        """Both layers are linear, so each bucket's share of every logit is known beforehand."""
        return (self.embedding @ self.softmax / self.temperature).astype("f4")


def probabilities(text: bytes, table: np.ndarray) -> np.ndarray:
    """Softmax over the averaged subword logits."""
    total, n = np.zeros(table.shape[1]), 0
    for buckets in subwords(text):
        counts = np.bincount(buckets, minlength=len(table)) if len(buckets) > len(table) else None
        total += table[buckets].sum(0, dtype="f8") if counts is None else counts @ table
        n += len(buckets)
    logits = total / max(1, n)
    odds = np.exp(logits - logits.max())
    return odds / odds.sum()


def counted_subwords(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a text fills, and each one's share of its subwords."""
    counts = np.zeros(BUCKETS, np.int64)
    for buckets in subwords(text):
        counts += np.bincount(buckets, minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found] / max(1, counts.sum())


def fit(texts: list[tuple[np.ndarray, np.ndarray]], languages: list[str], epochs: int = 6, rate: float = 0.3, seed: int = 7) -> LanguageModel:
    """Train on nine tenths of the texts, given as their counted subwords; the rest sets the temperature and the threshold for sure answers."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    truth = np.array([names.index(x) for x in languages])
    model = LanguageModel(names, rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS, np.zeros((DIMENSIONS, len(names))))
    order = rng.permutation(len(texts))
    learn, check = (order[len(order) // 10:], order[:len(order) // 10]) if len(order) >= 50 else (order, order)
    steps = epochs * len(learn)
    for step, k in enumerate(np.concatenate([rng.permutation(learn) for _ in range(epochs)])):
        buckets, shares = texts[k]
        mean = shares @ model.embedding[buckets]
        odds = np.exp((z := mean @ model.softmax) - z.max())
        error = odds / odds.sum()
        error[truth[k]] -= 1
        now = rate * (1 - step / steps)
        back = model.softmax @ error
        model.softmax -= now * np.outer(mean, error)
        model.embedding[buckets] -= now * len(buckets) ** 0.5 * np.outer(shares, back)
    logits = np.array([texts[k][1] @ model.embedding[texts[k][0]] @ model.softmax for k in check])

    def loss(temperature: float) -> float:
        z = logits / temperature
        z = z - z.max(1, keepdims=True)
        return float((np.log(np.exp(z).sum(1)) - z[np.arange(len(check)), truth[check]]).mean())

    model.temperature = min(np.geomspace(0.05, 5, 60), key=loss)
    z = np.exp((logits - logits.max(1, keepdims=True)) / model.temperature)
    best, right = (z / z.sum(1, keepdims=True)).max(1), logits.argmax(1) == truth[check]
    rank = np.argsort(-best)
    good = np.flatnonzero(np.cumsum(right[rank]) >= SURE * np.arange(1, len(rank) + 1))
    model.sure_from = float(best[rank][good[-1]]) if len(good) else 1.0
    return model


def train_language(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   most_rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Fit on rows with a language and a letter, at most ``most_rows``, drawn by a hash. Spark tasks count the
    subwords; the driver sees the counts of the sample only. Without such rows there is no model."""

    @F.arrow_udf("struct<buckets: array<int>, shares: array<float>>")
    def count(texts: pa.Array) -> pa.Array:
        both = [counted_subwords(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([b.astype("i4") for b, _ in both], pa.list_(pa.int32())),
             pa.array([s.astype("f4") for _, s in both], pa.list_(pa.float32()))], ["buckets", "shares"])

    rows = drawn_rows(labelled.where(F.col(lang_col).isNotNull() & has_letter(F.col(text_col))), most_rows)
    got = rows.select("drawn", F.col(lang_col).alias("lang"), count(F.col(text_col).cast("binary")).alias("x")).toArrow()
    if not len(got):
        return None
    column = got["x"].combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    buckets, shares = column.field("buckets"), column.field("shares")
    order = np.lexsort((got["lang"].to_numpy(), got["drawn"].to_numpy())).tolist()
    return fit([(buckets[k].values.to_numpy(), shares[k].values.to_numpy()) for k in order], [got["lang"][k].as_py() for k in order])


def identify_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, its ``lang_score`` (0 to 1) and ``lang_sure`` to every row of ``docs``.

    A text that is null or has no letter is ``und`` with score 0, and so is every text without a model.
    ``lang_sure`` is false where the score is below the threshold that the model was calibrated to.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0), "lang_sure": F.lit(False)})
    table, names = model.table(), np.array(model.languages)

    @F.arrow_udf("struct<name: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        got = [probabilities(t or b"", table) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([str(names[p.argmax()]) for p in got], pa.string()),
                                           pa.array([float(p.max()) for p in got], pa.float64())], ["name", "score"])

    known = has_letter(F.col(text_col))
    return docs.withColumn("lang_found", predict(F.col(text_col).cast("binary"))).withColumns({
        "lang_pred": F.when(known, F.col("lang_found.name")).otherwise(UNDETERMINED),
        "lang_score": F.when(known, F.col("lang_found.score")).otherwise(0.0),
        "lang_sure": known & (F.col("lang_found.score") >= model.sure_from)}).drop("lang_found")


def document_language_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of each of the ``documents``, learned from those that are not held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = train_language(docs.where(~held_out("doc_id")))
    return identify_language(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_sure").alias("sure"))
