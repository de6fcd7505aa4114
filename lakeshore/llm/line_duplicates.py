"""Near-duplicate lines by a segment-partition edit join.

Two lines within ``k`` edits of each other share at least one of ``k + 1`` segments that the
shorter one is cut into, nearly at the same place. Every distinct line is therefore indexed
under its own segments and probes the segments that lines of its length, or up to ``k``
characters shorter, may have. Only lines that meet another one under a key are compared, by
a bit-parallel edit distance that stays inside the band of ``k`` diagonals. A line is a duplicate
only if one within ``k`` edits of it comes earlier in the corpus; that a third line is near both
doesn't make two lines duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import settled
from lakeshore.operators.joins import join_groups

#: Distinct lines that a task indexes together, and bytes of text per group of index keys.
CHUNK_LINES, BUCKET_BYTES = 20_000, 4_000_000
#: Lines under one index key above which they are compared tile by tile, in several tasks.
TILE_LINES = 4096


def segments(size: int, edits: int) -> list[tuple[int, int]]:
    """Start and length of the segments of a line of that size, the longer ones last."""
    short, longer = divmod(size, edits + 1)
    found, at = [], 0
    for k in range(edits + 1):
        length = short + (k >= edits + 1 - longer)
        found.append((at, length))
        at += length
    return found


def probes(size: int, other: int, edits: int) -> list[tuple[int, int, int]]:
    """Segment number, start and length of the parts of a line of ``size`` that can equal a segment of a line
    of ``other`` characters, ``other`` being at most ``size``."""
    more, found = size - other, []
    for k, (at, length) in enumerate(segments(other, edits)):
        low = max(0, at - k, at + more - (edits - k))
        high = min(size - length, at + k, at + more + (edits - k))
        found += [(k, start, length) for start in range(low, high + 1)]
    return found


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether the edit distance is at most ``edits``. One machine word per number of edits holds the reachable
    cells of a column, bit ``o`` standing for the diagonal ``o - edits``."""
    if abs(len(a) - len(b)) > edits:
        return False
    whole = (1 << 2 * edits + 1) - 1
    reached = [((1 << d + 1) - 1) << edits for d in range(edits + 1)]
    padded = "\0" * edits + a + "\0" * (2 * edits + 1)
    for j, char in enumerate(b):
        same = 0
        for o in range(2 * edits + 1):
            if padded[j + o] == char and edits <= j + o < edits + len(a):
                same |= 1 << o
        new: list[int] = []
        for d, old in enumerate(reached):
            now = old & same
            if d:
                now |= reached[d - 1] | reached[d - 1] >> 1 | new[d - 1] << 1
            new.append(now & whole)
        reached = new
        if not reached[-1]:
            return False
    return bool(reached[-1] >> (len(a) - len(b) + edits) & 1)


def late_lines(texts: list[str], edits: int, tiles: np.ndarray | None = None) -> np.ndarray:
    """Which of the lines, given in the order of the corpus, have another one before them within so many edits. Character counts
    rule most pairs out. With ``tiles``, only lines of different tiles are compared."""
    counts = np.array([np.bincount(np.frombuffer(t.encode("utf-32-le"), "<u4") % 32, minlength=32) for t in texts])
    late = np.zeros(len(texts), bool)
    for k in range(1, len(texts)):
        near = np.abs(counts[:k] - counts[k]).sum(1) <= 2 * edits
        if tiles is not None:
            near &= tiles[:k] != tiles[k]
        late[k] = any(within_edits(texts[k], texts[other], edits) for other in np.flatnonzero(near))
    return late


def meeting_lines(docs: DataFrame, edits: int, shortest: int) -> DataFrame:
    """``(key long, id long)`` of the lines that share an index key with another line, from ``(text binary)``."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(16, size // BUCKET_BYTES)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans: dict[int, list[tuple[int, int, int, int]]] = {}

        def plan(size: int) -> list[tuple[int, int, int, int]]:
            if size not in plans:
                own = [(size, k, at, length, 1) for k, (at, length) in enumerate(segments(size, edits))]
                probing = [(other, *probe, 0) for other in range(max(shortest, size - edits), size + 1)
                           for probe in probes(size, other, edits)]
                plans[size] = [((other * (edits + 1) + k) * 2, 4 * at, 4 * (at + length), role)
                               for other, k, at, length, role in own + probing]
            return plans[size]

        def flush(lines: set[bytes]) -> Iterator[pa.RecordBatch]:
            keys, ids, digest = [], [], xxhash.xxh3_64_intdigest
            for line in lines:
                wide = line.decode("utf-8", "replace").encode("utf-32-le")
                if len(wide) < 4 * shortest:
                    continue
                todo = plan(len(wide) // 4)
                keys += [digest(wide[low:high], seed) & -2 | role for seed, low, high, role in todo]
                ids += [xxhash.xxh64_intdigest(line, 42)] * len(todo)
            both = np.array([keys, ids], np.uint64)
            bucket = (both[0] >> np.uint64(32)).astype(np.int64) % buckets
            order = np.argsort(bucket, kind="stable")
            bounds = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
            if len(order):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[order[bounds[:-1]]]),
                     pa.array([both[:, order[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                    ["bucket", "entries"])

        lines: set[bytes] = set()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                lines.update(text.split(b"\n"))
                if len(lines) >= CHUNK_LINES:
                    yield from flush(lines)
                    lines = set()
        yield from flush(lines)

    def meet(table: pa.Table) -> pa.Table:
        keys, ids = np.concatenate([np.frombuffer(e, np.uint64).reshape(2, -1) for e in table["entries"].to_pylist()], axis=1)
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]))
        keys, ids = keys[new], ids[new]
        first = np.flatnonzero(np.diff(keys >> np.uint64(1), prepend=~keys[:1]))
        count = np.diff(np.append(first, len(keys)))
        # A key is worth a look if a line is indexed there and the lines under it are not all the same one.
        indexed = np.bitwise_or.reduceat(keys & np.uint64(1), first) > 0
        differ = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first)
        chosen = np.repeat(indexed & differ, count)
        found = np.unique(np.stack((keys[chosen] >> np.uint64(1), ids[chosen])), axis=1).view(np.int64)
        return pa.table({"key": found[0], "id": found[1]})

    return docs.select("text").mapInArrow(deal, "bucket long, entries binary").groupBy("bucket").applyInArrow(meet, "key long, id long")


def tile_pairs(meeting: DataFrame) -> DataFrame:
    """``(key, low, high, tile, id)``: every two lines under a key ``(key long, id long)`` meet in one pair of tiles
    ``low`` and ``high``. Most keys have a single tile; a very common one gets as many as its lines need."""
    crowded = meeting.groupBy("key").count().where(F.col("count") > TILE_LINES).select(
        "key", F.ceil(F.col("count") / TILE_LINES).alias("tiles"))
    dealt = meeting.join(crowded, "key", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1))).select(
        "key", "id", F.pmod("id", "tiles").alias("tile"), F.explode(F.expr("sequence(0, tiles - 1)")).alias("other"))
    return dealt.select("key", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "id")


def lines_after_near_ones(lines: DataFrame, firsts: DataFrame, meeting: DataFrame, edits: int) -> DataFrame:
    """The ``(line long)`` of ``firsts`` whose first place comes after that of another line within so many edits. ``lines`` holds
    all texts ``(line long, written string)``, ``meeting`` those that share an index key."""
    wanted = lines.join(meeting.select(F.col("id").alias("line")).distinct(), "line").groupBy("line").agg(F.first("written").alias("written"))
    placed = wanted.join(firsts, "line").select(F.col("line").alias("id"), "written", "first.*")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("none", "row_id", "tag", "line_no")])
        tiles = table["tile"].to_numpy() if table["low"][0] != table["high"][0] else None
        return pa.table({"line": table["id"].filter(pa.array(late_lines(table["written"].to_pylist(), edits, tiles)))})

    return tile_pairs(meeting).join(placed, "id").groupBy("key", "low", "high").applyInArrow(compare, "line long").distinct()


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = 2,
                   shortest: int = 20) -> DataFrame:
    """``(id, n_lines, n_removed, removed)`` per row of ``docs``; ``removed`` lists the numbers (from 0) of the lines
    that equal or nearly equal an earlier line, in a row of smaller id or before in the same text.

    Lines end at line feeds. Blank lines always stay. Null and empty texts have one, blank, line. Null ids count as the
    largest; of rows that share an id, the one with the smaller hash of its text comes first, and rows that share the
    text too get the same result. An empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).select("id", F.xxhash64("text").alias("tag"), "text")
    lines = settled(rows.select("id", "tag", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(F.trim("line") != "").select(
        "id", "tag", "line_no", F.xxhash64("line").alias("line")))
    place = F.struct(F.col("id").isNull().alias("none"), F.col("id").alias("row_id"), "tag", "line_no")
    firsts = settled(lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("n")))
    meeting = settled(meeting_lines(rows.select(F.col("text").cast("binary")), edits, shortest))
    written = rows.select(F.explode(F.split("text", "\n")).alias("written")).select(F.xxhash64("written").alias("line"), "written")
    late = lines_after_near_ones(written, firsts, meeting, edits).withColumn("late", F.lit(True))
    repeated = settled(firsts.join(late, "line", "left").where("n > 1 or late"))
    gone = join_groups(lines, repeated, ["line"], "n").where(F.col("late").isNotNull() | (place != F.col("first"))).groupBy("id", "tag").agg(
        F.array_sort(F.collect_set("line_no")).alias("removed"))
    counted = rows.select("id", "tag", F.size(F.split("text", "\n")).cast("long").alias("n_lines"))
    gone = gone.select(F.col("id").alias("id_"), F.col("tag").alias("tag_"), "removed")
    return counted.join(gone, F.col("id").eqNullSafe(F.col("id_")) & (F.col("tag") == F.col("tag_")), "left").select(
        "id", "n_lines", F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def repeated_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of each of the ``documents`` that came before, give or take two characters."""
    return repeated_lines(spark.read.parquet(f"{source_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")
