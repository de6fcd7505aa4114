"""Cheapest repair of chat transcripts, so that turns alternate as training needs them.

A repaired conversation has the roles ``(system? (user assistant)+)?``. Turns are kept, given another
role, deleted or inserted; every edit has a cost. Costs are found from the end: for each turn and each
kind of turn that may come before it, the least cost of finishing. The edits that keep to those costs
form a graph, and of its paths the one is taken whose edits, written as initials, come first in the
alphabet. For that, the nodes on optimal edits are ranked by their next 1, 2, 4, 8 ... edits; the ranks
pick each node's way on, and pointers doubled in the same manner read out the whole path.

Many conversations are solved side by side. One of more than ``LONG`` turns is cut into pieces that lie
in different tasks: first each piece tells what it costs from any state to any other, then every piece
learns what follows it, and at last which state comes before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import settled, stored

#: Turns up to which a conversation is repaired in one piece.
LONG = 4096
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
FAR = 1 << 40
#: States: nothing yet, after system, after user, after assistant. Where a new or re-roled turn leads from each,
#: and where a kept one leads, by its role (system, user, assistant, other); 4 is nowhere.
NEW = np.array([2, 2, 3, 2])
KEPT = np.array([[1, 4, 4, 4], [2, 2, 4, 2], [4, 4, 3, 4], [4, 4, 4, 4]])
#: Costs of ending in each state, and the turns that are then still inserted.
FINAL, TAIL = np.array([0, 2 * INSERT, INSERT, 0]), (0, 2, 1, 0)
FAULTS = ("", "truncated", "blank", "duplicate")
EDITS = ("", "Delete", "Insert", "Keep", "Rerole")
SPACES = " \t\n\x0b\x0c\r"
REPAIRED = ("conv_id long, place long, step int, turn long, old_role string, fault string, edit string, cost long, role string, "
            "text string")


def edit_costs(roles: np.ndarray, faults: np.ndarray, sizes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Least cost of finishing, for each conversation, turn and state before the turn. ``roles`` and ``faults`` (numbers in
    ``KEPT`` and ``FAULTS``) have a row per conversation, of which the first ``sizes`` count; ``ends`` are the costs after them."""
    cost = np.repeat(ends[:, None], roles.shape[1] + 1, 1)
    stay, nowhere = np.where(faults > 1, FAR, TRUNCATED * (faults == 1)), np.full((len(roles), 1), FAR)
    for turn in reversed(range(roles.shape[1])):
        after, fee = np.hstack((cost[:, turn + 1], nowhere)), stay[:, turn, None]
        best = np.minimum(after[:, :4] + DELETE, np.take_along_axis(after, KEPT[roles[:, turn]], 1) + fee)
        best = np.minimum(best, after[:, NEW] + REROLE + fee)
        for _ in range(2):
            best = np.minimum(best, best[:, NEW] + INSERT)
        cost[:, turn] = np.where(turn < sizes[:, None], np.minimum(best, FAR), ends)
    return cost


def least_edits(roles: np.ndarray, faults: np.ndarray, sizes: np.ndarray, cost: np.ndarray, entry: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The alphabetically first of each conversation's cheapest edits, as numbers in ``EDITS`` that end in zeros, and the state after them."""
    count, width = roles.shape
    turn, state = np.arange(width)[:, None], np.arange(4)
    stay = np.where(faults > 1, FAR, TRUNCATED * (faults == 1))[..., None]
    kept = KEPT[roles]
    after = np.concatenate((cost[:, 1:], np.full((count, width, 1), FAR)), 2)
    price = np.stack((after[..., :4] + DELETE, cost[:, :-1, NEW] + INSERT, np.take_along_axis(after, kept, 2) + stay,
                      after[..., NEW] + REROLE + stay), 3)
    best = (price == cost[:, :-1, :, None]) & (turn < sizes[:, None, None])[..., None] & (cost[:, :-1, :, None] < FAR)
    shape = (count, width, 4)
    target = np.stack([np.broadcast_to(x, shape) for x in (
        4 * (turn + 1) + state, 4 * turn + NEW, 4 * (turn + 1) + kept % 4, 4 * (turn + 1) + NEW)], 3)
    # Nodes are numbered 4 * turn + state; those after the last turn lead to themselves.
    nodes = 4 * (width + 1)
    best, target = best.reshape(count, -1, 4), target.reshape(count, -1, 4)
    still = np.broadcast_to(np.arange(nodes), (count, nodes))

    def along(choice: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        letter, jump = np.zeros((count, nodes), np.int64), still.copy()
        goes = best.any(2)
        letter[:, :-4] = np.where(goes, choice + 1, 0)
        jump[:, :-4] = np.where(goes, np.take_along_axis(target, choice[..., None], 2)[..., 0], still[:, :-4])
        return letter, jump

    rank, jump = along(best.argmax(2))
    for _ in range(int(3 * width).bit_length()):
        pair = rank * (nodes * count + 5) + np.take_along_axis(rank, jump, 1)
        rank, jump = np.unique(pair, return_inverse=True)[1].reshape(rank.shape), np.take_along_axis(jump, jump, 1)
    order = np.arange(4) * (nodes * count + 5) + np.take_along_axis(rank[:, None], target.reshape(count, 1, -1), 2).reshape(target.shape)
    letter, jump = along(np.where(best, order, np.iinfo(np.int64).max).argmin(2))
    path = np.full((count, 1), entry)
    while np.take_along_axis(letter, path[:, -1:], 1).any():
        path, jump = np.hstack((path, np.take_along_axis(jump, path, 1))), np.take_along_axis(jump, jump, 1)
    return np.take_along_axis(letter, path, 1), path[:, -1] % 4


def _padded(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """Runs of ``values`` as rows of one width."""
    place = np.arange(width)
    return np.where(place < sizes[:, None], values[np.minimum(starts[:, None] + place, len(values) - 1)], 0)


def repair_runs(roles: np.ndarray, faults: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Edits of whole conversations that lie one after the other."""
    edits: list[np.ndarray] = [np.empty(0, int)] * len(sizes)
    width = 2 ** np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
    for w in np.unique(width):  # of like lengths, so that little is filled up
        chosen = np.flatnonzero(width == w)
        for own in np.array_split(chosen, max(1, len(chosen) * w // 100_000)):
            many = [_padded(x, starts[own], sizes[own], w) for x in (roles, faults)]
            cost = edit_costs(*many, sizes[own], np.tile(FINAL, (len(own), 1)))
            found, last = least_edits(*many, sizes[own], cost)
            for k, path, state in zip(own, found, last):
                edits[k] = np.append(path[path > 0], np.full(TAIL[state], 2))
    return edits


def edited(conv, rows: Iterator[tuple], edits: np.ndarray, state: int = 0) -> Iterator[tuple]:
    """Rows of ``REPAIRED`` for the turns ``(place, turn, role, fault, text)`` and their edits. Inserted turns take the place of the turn
    that follows, or of the last one."""
    place, step, names = 0, 0, (None, None, "user", "assistant")
    pending, rows = 0, iter(rows)
    for edit in edits.tolist():
        if edit == 2:
            pending += 1
            continue
        place, turn, role, fault, text = next(rows)
        for step in range(pending):
            state = int(NEW[state])
            yield conv, place, step, None, None, None, "Insert", INSERT, names[state], ""
        pending, fee = 0, TRUNCATED if fault == 1 else 0
        common = (conv, place, 2, turn, role, FAULTS[fault] or None, EDITS[edit])
        if edit == 1:
            yield *common, DELETE, None, text
        elif edit == 3:
            state = int(KEPT["sua".index(role[0]), state])
            yield *common, fee, role, text
        else:
            state = int(NEW[state])
            yield *common, REROLE + fee, names[state], text
    for step in range(pending):
        state = int(NEW[state])
        yield conv, place, 3 + step, None, None, None, "Insert", INSERT, names[state], ""


def _batches(rows: Iterator[tuple], columns: str = REPAIRED) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == 2048:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _repair_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations that come one after the other, turns in order."""

    def solved(table: pa.Table) -> Iterator[tuple]:
        conv, turn, role, text, kind, fault = (table[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "kind", "fault"))
        if not conv:
            return
        starts = np.array([k for k in range(len(conv)) if k == 0 or conv[k] != conv[k - 1]])
        sizes = np.diff(np.append(starts, len(conv)))
        for start, size in zip(starts, sizes):
            seen = set()
            for k in range(start, start + size):
                if fault[k] != 2 and (said := (role[k], text[k])) in seen:
                    fault[k] = 3
                else:
                    seen.add((role[k], text[k]))
        edits = repair_runs(np.array(kind), np.array(fault), starts, sizes)
        for start, size, own in zip(starts, sizes, edits):
            yield from edited(conv[start], ((k - start, turn[k], role[k], fault[k], text[k]) for k in range(start, start + size)), own)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        conv = batch["conv_id"].to_pylist()
        new = next((k for k in range(len(conv) - 1, 0, -1) if conv[k] != conv[k - 1]), 0)
        if new or (held and conv and conv[0] != held[-1]["conv_id"][-1].as_py()):
            yield from _batches(solved(pa.Table.from_batches([*held, batch.slice(0, new)])))
            held = []
        if len(batch) > new:
            held.append(batch.slice(new))
    if held:
        yield from _batches(solved(pa.Table.from_batches(held)))


def _repair_long(long: DataFrame) -> DataFrame:
    """Repair conversations of any length. Only turns without their texts are dealt with until the edits are known."""
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    rows = stored(long.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "long-conversations")
    # A repeat is told by the first turn of its kind in its part, and by the first part that has one.
    said = [F.xxhash64("role", "text").alias("said"), F.xxhash64("text", F.lit(1), "role").alias("too")]
    firsts = rows.where("fault <> 2").select("conv_id", "part", "place", *said).groupBy("conv_id", "part", "said", "too").agg(F.min("place").alias("place"))
    first = firsts.withColumn("at", F.row_number().over(Window.partitionBy("conv_id", "said", "too").orderBy("part"))).where(
        "at = 1").select("place", F.lit(True).alias("is_first"))
    turns = rows.select("conv_id", "part", "place", "kind", "fault").join(first, "place", "left").withColumn(
        "fault", F.when((F.col("fault") != 2) & F.col("is_first").isNull(), 3).otherwise(F.col("fault")))

    def pieces(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        kind, fault, place = (table[c].to_numpy() for c in ("kind", "fault", "place"))
        starts = np.arange(0, len(kind), LONG)
        sizes = np.minimum(LONG, len(kind) - starts)
        many = [_padded(x, starts, sizes, LONG) for x in (kind, fault)]
        through = np.stack([edit_costs(*many, sizes, np.tile(np.where(np.arange(4) == end, 0, FAR), (len(sizes), 1)))[:, 0]
                            for end in range(4)], 2)
        same = pa.array(np.zeros(len(starts), int))
        return pa.table({"conv_id": table["conv_id"].take(same), "place": place[starts], "kinds": [x.tobytes() for x in np.split(kind.astype("u1"), starts[1:])],
                         "faults": [x.tobytes() for x in np.split(fault.astype("u1"), starts[1:])],
                         "places": [x.astype("<i8").tobytes() for x in np.split(place, starts[1:])], "through": [x.tobytes() for x in through]})

    cut = settled(turns.groupBy("conv_id", "part").applyInArrow(
        pieces, "conv_id long, place long, kinds binary, faults binary, places binary, through binary"))

    def after(table: pa.Table) -> pa.Table:
        table, costs, follow = table.sort_by([("place", "descending")]), FINAL, []
        for through in table["through"].to_pylist():
            follow.append(costs.astype("<i8").tobytes())
            costs = np.minimum((np.frombuffer(through, "<i8").reshape(4, 4) + costs).min(1), FAR)
        return pa.table({"place": table["place"], "ends": follow})

    def ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                kind, fault = (np.frombuffer(row[c], "u1").astype(int)[None] for c in ("kinds", "faults"))
                size = np.array([kind.shape[1]])
                cost = edit_costs(kind, fault, size, np.frombuffer(row["ends"], "<i8")[None])
                found = [least_edits(kind, fault, size, cost, entry) for entry in range(4)]
                yield from _batches(iter([(row["conv_id"], row["place"], entry, int(last[0]), edits[edits > 0].astype("u1").tobytes())
                                          for entry, (edits, last) in enumerate(found)]), "conv_id long, place long, entry int, last int, edits binary")

    def walk(table: pa.Table) -> pa.Table:
        leads = {(p, e): x for p, e, x in zip(*(table[c].to_pylist() for c in ("place", "entry", "last")))}
        places, state, states = sorted({p for p, _ in leads}), 0, []
        for place in places:
            states.append(state)
            state = leads[place, state]
        return pa.table({"place": places, "entry": pa.array(states, pa.int32()), "tail": pa.array([0] * (len(places) - 1) + [TAIL[state]], pa.int32())})

    ends = cut.select("conv_id", "place", "through").groupBy("conv_id").applyInArrow(after, "place long, ends binary")
    all_ways = settled(cut.join(ends, "place").mapInArrow(ways, "conv_id long, place long, entry int, last int, edits binary"))
    taken = all_ways.select("conv_id", "place", "entry", "last").groupBy("conv_id").applyInArrow(walk, "place long, entry int, tail int")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                edits = [*row["edits"], *[2] * row["tail"]]
                places = np.frombuffer(row["places"], "<i8").tolist()
                own, at, state = [[] for _ in places], 0, row["entry"]
                for edit in edits:
                    own[min(at, len(places) - 1)].append(edit)
                    at += edit != 2
                out = []
                for place, kind, fault, mine in zip(places, row["kinds"], row["faults"], own):
                    out.append((place, state, fault, bytes(mine)))
                    for edit in mine:
                        state = state if edit == 1 else int(KEPT[kind, state] if edit == 3 else NEW[state])
                yield from _batches(iter(out), "at long, entry int, final_fault int, edits binary")

    edits = cut.drop("conv_id", "through").join(taken, "place").join(all_ways.drop("conv_id", "last"), ["place", "entry"]).mapInArrow(
        assign, "at long, entry int, final_fault int, edits binary")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _batches(out for r in batch.to_pylist() for out in edited(
                r["conv_id"], [(r["place"], r["turn"], r["role"], r["final_fault"], r["text"])], np.frombuffer(r["edits"], "u1"), r["entry"]))

    return rows.join(edits, F.col("place") == F.col("at")).select(
        "conv_id", "place", "turn", "role", "text", "entry", "final_fault", "edits").mapInArrow(apply, REPAIRED)


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", long: int = LONG) -> DataFrame:
    """The cheapest edits that repair each conversation, one row ``REPAIRED`` per edit, in the order ``place, step``.

    Turns come by number, null first; those of one number by role, then text. Roles count by their first letter. A turn
    without a character other than white space is blank, one whose role and text came before in its conversation a
    duplicate; both are deleted. A truncated one, whose last such character is none of ``.!?``, may stay at a cost.
    Deleted turns have no new role, inserted ones no number, old role or text. A null role or text counts as empty, rows
    with a null conversation make one of their own. An empty table gives an empty result; other columns are ignored.
    """
    last = F.right(F.rtrim(F.col("text"), F.lit(SPACES)), F.lit(1))
    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "*", F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(F.col("role").startswith("a"), 2)
        .otherwise(3).alias("kind"), F.when(last == "", 2).when(last.isin(".", "!", "?"), 0).otherwise(1).alias("fault"))
    # At most one conversation for each ``long`` rows, so their names are few enough to broadcast.
    crowded = settled(rows.groupBy("conv_id").count().where(F.col("count") > long).select(F.col("conv_id").alias("crowded")))
    same = F.col("conv_id").eqNullSafe(F.col("crowded"))
    is_long = not crowded.isEmpty()
    usual = rows.join(F.broadcast(crowded), same, "left_anti") if is_long else rows
    repaired = usual.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text").mapInArrow(
        _repair_whole, REPAIRED)
    return repaired.union(_repair_long(rows.join(F.broadcast(crowded), same, "left_semi"))) if is_long else repaired


SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row ``SUMMARY`` per conversation that has edits: numbers missing between the turns, faults, neighbours whose roles do
    not follow each other, total cost, initials of the edits, and SHA-256 of the repaired ``role:text`` lines. Turns stream
    through in order, so that a conversation of any length takes little memory but for its initials."""
    import hashlib

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conv, first = None, True
        for batch in batches:
            for name, _, _, turn, old, fault, edit, cost, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if first or name != conv:
                    if not first:
                        yield conv, (last - low + 1 - numbers if numbers else 0), *counts.values(), illegal, total, "".join(audit), digest.hexdigest()
                    conv, first, last, low, numbers, illegal, total, before = name, False, None, None, 0, 0, 0, None
                    counts, audit, digest, lines = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [], hashlib.sha256(), 0
                audit.append(edit[0])
                total += cost
                if edit != "Insert":
                    if turn is not None and turn != last:
                        low, last, numbers = turn if low is None else low, turn, numbers + 1
                    if fault:
                        counts[fault] += 1
                    illegal += before is not None and before + old[:1] not in ("su", "ua", "au")
                    before = old[:1]
                if role is not None:
                    digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                    lines += 1
        if not first:
            yield conv, (last - low + 1 - numbers if numbers else 0), *counts.values(), illegal, total, "".join(audit), digest.hexdigest()

    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").mapInArrow(
        lambda batches: _batches(summed(batches), SUMMARY), SUMMARY)
