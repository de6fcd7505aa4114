"""Repair of transcripts against a search over all edits."""

import hashlib
import heapq
import random
import re

import pytest

from lakeshore.llm.conversations import repair_conversations, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def plain_repair(turns):
    """Cheapest edits and, among them, the alphabetically first, by searching from the start. Returns counts too."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    faults, seen = [], set()
    for _, role, text in turns:
        shown = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if (at, roles[-1:], roles == "s") in done:
            continue
        done.add((at, roles[-1:], roles == "s"))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            break
        new = "assistant" if roles[-1:] == "u" else "user"
        heapq.heappush(heap, (cost + 3, audit + "I", at, roles + new[0], (*lines, f"{new}:")))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles, lines))
            if faults[at] in ("", "truncated"):
                fee = 3 if faults[at] else 0
                heapq.heappush(heap, (cost + 3 + fee, audit + "R", at + 1, roles + new[0], (*lines, f"{new}:{text}")))
                if role and re.fullmatch("s|s?(ua)*u?", roles + role[0]):
                    heapq.heappush(heap, (cost + fee, audit + "K", at + 1, roles + role[0], (*lines, f"{role}:{text}")))
    numbers = {t for t, _, _ in turns if t is not None}
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed, count, longest):
    """Damaged transcripts, made up for the test: any role, missing numbers, repeats, blanks and cut sentences."""
    draw = random.Random(seed)
    return [(conv if conv else None, draw.choice([None, *range(9)]) if longest < 20 else draw.randrange(longest),
             draw.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]),
             draw.choice(["Yes.", "No!", "Why? ", "I thi", "\t ", "", None, *(f"{k}." for k in range(9))]), "x")
            for conv in range(count) for _ in range(draw.randrange(1, longest))]


def check(spark, rows, **options):
    found = summarise_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3), **options)).collect()
    expected = {conv: plain_repair([r[1:4] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}
    assert {r.conv_id: tuple(r)[1:] for r in found} == expected
    assert len(found) == len(expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_many_short_conversations(spark, seed):
    check(spark, made_up(seed, 400, 12))


def test_long_conversations_are_cut_into_pieces(spark):
    check(spark, made_up(3, 12, 60), long=20)


def test_one_conversation_over_many_tasks(spark):
    rows = [(7, k, "user" if k % 2 == 0 or k % 97 == 0 else "assistant", f"Turn {k}{'.' if k % 31 else ''}", "x") for k in range(9000)]
    check(spark, [*rows, *rows[::500], (8, 1, "user", "Hi.", "x")])


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
