"""Near-duplicate lines against a plain version over made-up texts and a whole small table."""

from __future__ import annotations

import random
import string

import pyarrow.parquet as pq
import pytest

from lakeshore.llm import line_duplicates as ld


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, line, edits):
    line = list(line)
    for _ in range(edits):
        at = rng.randrange(len(line) + 1)
        line[at:at + rng.choice((0, 1))] = rng.choice(("", "q", "é"))
    return "".join(line)


def plain(rows, edits=2, shortest=20):
    """Every line against all different lines before it."""
    seen, out = {}, []
    for n, t in sorted(rows, key=lambda r: r[0]):
        gone = []
        for k, x in enumerate((t or "").split("\n")):
            if x.strip(" "):
                sizes = range(len(x) - edits, len(x) + edits + 1) if len(x) >= shortest else ()
                if x in seen.get(len(x), ()) or any(ld.within_edits(x, y, edits) for s in sizes if s >= shortest for y in seen.get(s, ())):
                    gone.append(k)
                seen.setdefault(len(x), set()).add(x)
        out.append((n, len((t or "").split("\n")), len(gone), gone))
    return out


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_edit_distance(edits):
    rng = random.Random(edits)
    for _ in range(3000):
        a = "".join(rng.choices("abc", k=rng.randrange(12)))
        b = edited(rng, a, rng.randrange(5)) if a and rng.random() < 0.7 else "".join(rng.choices("abc", k=rng.randrange(12)))
        assert ld.within_edits(a, b, edits) == (distance(a, b) <= edits), (a, b)


@pytest.mark.parametrize("tile", [4096, 3])
def test_made_up_lines(spark, monkeypatch, tile):
    """Small tiles give the same result: then most keys are compared tile by tile."""
    monkeypatch.setattr(ld, "CHUNK_LINES", 40)
    monkeypatch.setattr(ld, "TILE_LINES", tile)
    rng = random.Random(4)
    base = ["".join(rng.choices(string.ascii_lowercase + " é", k=rng.randrange(15, 60))) for _ in range(60)]
    rows = [(n, "\n".join(edited(rng, rng.choice(base), rng.randrange(5)) for _ in range(rng.randrange(1, 8)))) for n in range(120)]
    rows += [(200, None), (201, ""), (202, "\n \n"), (203, "short\nshort\nshore")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, line int, key string")
    got = sorted((r.id, r.n_lines, r.n_removed, r.removed) for r in ld.repeated_lines(docs).collect())
    assert got == plain(rows)
    assert ld.repeated_lines(docs.limit(0)).count() == 0


def test_a_later_line_between_two_does_not_link_them(spark):
    """The third line is two edits from either other one, but those are four apart."""
    rows = [(1, "numbered template line 00 aa"), (2, "numbered template line 11 bb"), (3, "numbered template line 11 aa")]
    found = ld.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: r.removed for r in found} == {1: [], 2: [], 3: [0]}


def test_whole_tables(spark, sf_small, odd_dir):
    rows = [(r["doc_id"], r["text"]) for r in pq.read_table(f"{sf_small}/documents.parquet").to_pylist()]
    got = sorted((r.doc_id, r.n_lines, r.n_removed, r.removed) for r in ld.repeated_lines_job(spark, sf_small).collect())
    assert got == plain(rows)
    assert ld.repeated_lines_job(spark, odd_dir).count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
