"""Repeated passages, found on the de Bruijn graph of the corpus.

Every window of ``length`` consecutive words is an edge of the graph, named by a hash. Edges
are dealt out by their minimizer, the smallest hash among the shorter word sequences inside,
so equal windows meet in one task and neighbours mostly travel together. The windows of a very
common minimizer are dealt out by their own hashes as well. Where they meet, each window
finds the earliest place in the corpus where it starts. Neighbouring repeated windows whose
sources are neighbours too form one nonbranching path and are kept as a single span with its
source coordinates. Joining the spans with the documents joins paths across tasks and removes
the words that they cover.

Two windows count as equal when both their minimizers (64 bits) and their own hashes (48
bits) agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words that a task looks at together; windows that repeat among them are settled there, so a passage that a
#: third of the corpus shares leaves each such chunk once.
CHUNK_WORDS = 700_000
#: Bytes of text per group of windows that are compared in one task.
BUCKET_BYTES = 4_000_000
#: One document in so many is looked at to find the very common minimizers. They decide where windows meet, never which are equal.
SAMPLED = 16
NO_ID = 2 ** 63 - 1
_R = np.uint64(0x9E3779B97F4A7C15)
SPANS = "doc long, tag int, start int, windows int, source_doc long, source_tag int, source_start int"
_RUN = np.dtype([("m", "<u8"), ("doc", "<i8"), ("tag", "<i4"), ("start", "<i4"), ("n", "<i4")])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` word hashes, doubling the length as far as it goes."""
    done, at, hashes, power, factor, n = None, 0, words, 1, _R, len(words) - length + 1
    while True:
        if length & power:
            done = hashes[at:at + n] if done is None else done * factor + hashes[at:at + n]
            at += power
        if 2 * power > length:
            return _mixed(done)
        hashes = hashes[:-power] * factor + hashes[power:]
        factor, power = factor * factor, 2 * power


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def _spans(doc, tag, start, later, source) -> np.ndarray:
    """Spans of the windows ``later``, each with the window ``source`` that it repeats; all are positions in the
    other arrays, which are in corpus order."""
    new = np.ones(len(later), bool)
    if len(later) > 1:
        a, b, c, d = later[1:], later[:-1], source[1:], source[:-1]
        new[1:] = ((doc[a] != doc[b]) | (tag[a] != tag[b]) | (start[a] != start[b] + 1)
                   | (doc[c] != doc[d]) | (tag[c] != tag[d]) | (start[c] != start[d] + 1))
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(later)))
    at, of = later[first], source[first]
    return [doc[at], tag[at], start[at], counts.astype(np.int32), doc[of], tag[of], start[of]]


def earlier(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose keys occurred before, and the first position of each."""
    order = np.lexsort(keys) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order[1:]] != k[order[:-1]] for k in keys]) if len(order) > 1 else new[1:]
    source = np.empty_like(order)
    source[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else order
    later = np.flatnonzero(source != np.arange(len(order)))
    return later, source[later]


def word_chunks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[list[tuple[int, int, np.ndarray]]]:
    """Documents ``(doc, tag, word hashes)`` in chunks of about ``most`` words."""
    chunk, words = [], 0
    for batch in batches:
        for doc, tag, text in zip(*(c.to_pylist() for c in batch.columns)):
            found = text.split()
            chunk.append((doc, tag, np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))))
            words += len(found)
            if words >= most:
                yield chunk
                chunk, words = [], 0
    yield chunk


def chunk_windows(docs: list[tuple[int, int, np.ndarray]], length: int, short: int) -> tuple[np.ndarray, ...]:
    """All windows of at least one document that is long enough, in corpus order: hash, minimizer, doc, tag and start."""
    docs = sorted({(d, t): w for d, t, w in docs}.items())
    words = np.concatenate([w for _, w in docs])
    sizes = np.array([len(w) for _, w in docs])
    ends = np.cumsum(sizes)
    which = np.repeat(np.arange(len(docs)), sizes)
    place = np.arange(len(words)) - np.repeat(ends - sizes, sizes)
    real = np.flatnonzero(place <= np.repeat(sizes, sizes) - length)
    windows = sequence_hashes(words, length)[real] >> np.uint64(16)
    least = sliding_least(sequence_hashes(words, short), length - short + 1)[real]
    doc = np.array([d for (d, _), _ in docs], np.int64)[which[real]]
    tag = np.array([t for (_, t), _ in docs], np.int32)[which[real]]
    return windows, least, doc, tag, place[real].astype(np.int32)


def crowded_minimizers(docs: DataFrame, length: int, short: int) -> tuple[np.ndarray, np.ndarray]:
    """Minimizers, in order, with more windows than a task should get from one, and the number of parts to deal each into."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in word_chunks(batches, CHUNK_WORDS):
            if chunk := [d for d in chunk if len(d[2]) >= length]:
                windows, least = chunk_windows(chunk, length, short)[:2]
                # Windows that repeat in a chunk leave it once. A single document rarely has more under a minimizer than one run.
                found, n = np.unique(least[np.unique(windows ^ _mixed(least), return_index=True)[1]], return_counts=True)
                many = n > length - short + 1
                yield pa.RecordBatch.from_arrays([pa.array(found[many].view(np.int64)), pa.array(n[many])], ["m", "n"])

    most = max(1, BUCKET_BYTES // 24)
    sampled = docs.where(F.pmod(F.xxhash64("doc", "tag"), F.lit(SAMPLED)) == 0).select("doc", "tag", "text")
    found = sampled.mapInArrow(count, "m long, n long").groupBy("m").agg((F.sum("n") * SAMPLED).alias("n")).where(F.col("n") > most).collect()
    found = sorted((r.m % 2 ** 64, -(-r.n // most)) for r in found)
    return np.array([m for m, _ in found], np.uint64), np.array([n for _, n in found], np.uint64)


def chunk_edges(docs: list[tuple[int, int, np.ndarray]], length: int, short: int, buckets: int,
                crowded: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple]:
    """Of documents ``(doc, tag, word hashes)``: spans that repeat among them, and per bucket the other windows."""
    docs = [d for d in docs if len(d[2]) >= length]
    if not docs:
        return
    windows, least, doc, tag, start = chunk_windows(docs, length, short)
    later, source = earlier([windows ^ _mixed(least)])
    yield None, _spans(doc, tag, start, later, source)
    fresh = np.ones(len(windows), bool)
    fresh[later] = False
    keep = np.flatnonzero(fresh)
    part = np.zeros(len(keep), np.uint64)
    if len(crowded[0]):
        at = np.minimum(np.searchsorted(crowded[0], least[keep]), len(crowded[0]) - 1)
        part = np.where(crowded[0][at] == least[keep], windows[keep] % crowded[1][at], part)
    new = np.ones(len(keep), bool)
    new[1:] = (np.diff(keep) != 1) | (least[keep[1:]] != least[keep[:-1]]) | (start[keep[1:]] == 0) | (part[1:] != part[:-1])
    first = np.flatnonzero(new)
    runs = np.empty(len(first), _RUN)
    at = keep[first]
    runs["m"], runs["doc"], runs["tag"], runs["start"] = least[at], doc[at], tag[at], start[at]
    runs["n"] = np.diff(np.append(first, len(keep)))
    bucket = ((runs["m"] + part[first]) * _R >> np.uint64(40)).astype(np.int64) % buckets
    order = np.argsort(bucket, kind="stable")
    bounds = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    by_byte = windows[keep].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
    for low, high in zip(bounds[:-1], bounds[1:]):
        own = order[low:high]
        n = runs["n"][own]
        rows = np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        columns = b"".join(np.ascontiguousarray(runs[name][own]).tobytes() for name in _RUN.names)
        yield int(bucket[own[0]]), len(own).to_bytes(4, "little") + columns + by_byte[rows].tobytes()


def _unpacked(payload: bytes) -> tuple[np.ndarray, np.ndarray]:
    count, at = int.from_bytes(payload[:4], "little"), 4
    runs = np.empty(count, _RUN)
    for name in _RUN.names:
        kind = _RUN[name]
        runs[name] = np.frombuffer(payload, kind, count, at)
        at += count * kind.itemsize
    windows = np.zeros((int(runs["n"].sum()), 8), np.uint8)
    windows[:, :6] = np.frombuffer(payload, np.uint8, offset=at).reshape(-1, 6)
    return runs, windows.view("<u8").ravel()


def bucket_spans(payloads: list[bytes]) -> list[np.ndarray]:
    """Spans among the windows of one bucket."""
    runs, windows = map(np.concatenate, zip(*map(_unpacked, payloads)))
    begin = np.cumsum(runs["n"]) - runs["n"]
    order = np.lexsort((runs["start"], runs["tag"], runs["doc"]))
    runs, begin = runs[order], begin[order]
    n = runs["n"]
    step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    windows = windows[np.repeat(begin, n) + step]
    doc, tag, least = (np.repeat(runs[k], n) for k in ("doc", "tag", "m"))
    start = (np.repeat(runs["start"], n) + step).astype(np.int32)
    later, source = earlier([windows, least])
    # A row that comes twice, id and text alike, does not repeat itself.
    other = (doc[later] != doc[source]) | (tag[later] != tag[source]) | (start[later] != start[source])
    return _spans(doc, tag, start, later[other], source[other])


def repeated_spans(docs: DataFrame, length: int = 20) -> DataFrame:
    """Spans of repeated windows in documents ``(doc long, tag int, text binary)``: each of ``windows`` windows from
    word ``start`` on also starts earlier, the first one at ``source_start`` in the source document."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, short = max(16, size // BUCKET_BYTES), max(1, 2 * length // 5)
    crowded = crowded_minimizers(docs, length, short)
    names = [c.split()[0] for c in SPANS.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32()]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in word_chunks(batches, CHUNK_WORDS):
            for bucket, found in chunk_edges(chunk, length, short, buckets, crowded):
                if bucket is None:
                    spans = pa.table([pa.array(c, k) for c, k in zip(found, kinds)], names=names)
                    yield from (pa.RecordBatch.from_arrays([pa.nulls(len(b), pa.int64()), pa.nulls(len(b), pa.binary()), b.to_struct_array()],
                                                           ["bucket", "edges", "span"]) for b in spans.to_batches(10_000))
                else:
                    yield pa.RecordBatch.from_arrays([pa.array([bucket]), pa.array([found], pa.binary()),
                                                      pa.nulls(1, pa.struct(list(zip(names, kinds))))], ["bucket", "edges", "span"])

    def compare(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            spans = table["span"].combine_chunks()
            return pa.Table.from_batches([pa.RecordBatch.from_struct_array(c) for c in getattr(spans, "chunks", [spans])])
        return pa.table([pa.array(c, k) for c, k in zip(bucket_spans(table["edges"].to_pylist()), kinds)], names=names)

    # Spans settled in their chunk only pass through, spread over many groups.
    fields = SPANS.replace(' long', ': long').replace(' int', ': int')
    dealt = docs.mapInArrow(deal, f"bucket long, edges binary, span struct<{fields}>")
    return dealt.withColumn("bucket", F.coalesce("bucket", -1 - F.pmod(F.xxhash64("span"), F.lit(buckets)))).groupBy(
        "bucket").applyInArrow(compare, SPANS)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20) -> DataFrame:
    """``(id, n_words, n_removed, kept)`` per row of ``docs``: the text without the words of any window of ``length``
    words that also starts earlier, in a row of smaller id or before in the same text; what stays is joined by spaces.

    Windows are judged on the texts as they come, not on what is left of them. Null and blank texts have no words. A null
    id counts as the largest; rows that share an id but not the text are ordered by a hash of the text, and rows
    that share both get the same result. An empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", F.coalesce(F.col("id").cast("long"), F.lit(NO_ID)).alias("doc"),
        F.xxhash64("text").bitwiseAND(0x7FFFFFFF).cast("int").alias("tag"), "text")
    spans = repeated_spans(rows.select("doc", "tag", "text"), length).groupBy("doc", "tag").agg(
        F.collect_list(F.struct("start", "windows")).alias("spans"))

    @F.arrow_udf("struct<n_words: long, n_removed: long, kept: string>")
    def cut(texts: pa.Array, starts: pa.Array, windows: pa.Array) -> pa.Array:
        counts, removed, kept = [], [], []
        for text, first, n in zip(texts.to_pylist(), starts, windows):
            words = text.split()
            covered = np.zeros(len(words) + 1, np.int64)
            if first.is_valid:
                first, n = first.values.to_numpy(), n.values.to_numpy()
                np.add.at(covered, first, 1)
                np.add.at(covered, first + n + length - 1, -1)
            stays = np.cumsum(covered)[:-1] == 0
            counts.append(len(words))
            removed.append(len(words) - int(stays.sum()))
            kept.append(b" ".join(words if not removed[-1] else [words[k] for k in np.flatnonzero(stays)]))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                           pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "kept"])

    return rows.join(spans, ["doc", "tag"], "left").select(
        "id", cut("text", F.col("spans.start"), F.col("spans.windows")).alias("r")).select("id", "r.*")


def remove_repeats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each of the ``documents`` without passages of 20 words or more that came before."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return remove_repeats(docs).select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
