"""Near-duplicate vectors against all pairs, over whole small tables and made-up odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from lakeshore.llm import near_vectors


def plain(rows, least=0.9):
    good = [k for k, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    x = np.array([rows[k][1] for k in good], np.float32).astype(float)
    x /= np.sqrt((x ** 2).sum(1, keepdims=True))
    close = x @ x.T >= least
    links, root = [0] * len(rows), list(range(len(rows)))
    for i, k in enumerate(good):
        links[k] = int(close[i].sum()) - 1
    label = np.array([rows[k][0] for k in good], float)
    while True:
        new = np.array([label[c].min() for c in close])
        if (new == label).all():
            break
        label = new
    first = {k: int(v) for k, v in zip(good, label)}
    return sorted((n, links[k], first.get(k, n), first.get(k, n) == n) for k, (n, _) in enumerate(rows))


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_whole_table(spark, request, which, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE_ROWS", 100)
    folder = request.getfixturevalue(which)
    t = pq.read_table(f"{folder}/embeddings.parquet").to_pylist()
    rows = [(r["vec_id"], r["embedding"]) for r in t if r["vec_id"] is not None]
    got = near_vectors.near_vectors_job(spark, folder).where("vec_id is not null").collect()
    if len(rows) == len(t):
        assert sorted(map(tuple, got)) == plain(rows)
    assert len(got) == len(rows)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [1.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]),
            (7, [None, 1.0]), (8, [0.0, 1.0]), (9, []), (10, [float("inf"), 0.0]), (10, [0.0, -1.0])]
    make = lambda r: spark.createDataFrame([(*x, 5, 6) for x in r], "vec_id long, embedding array<float>, node int, n int")
    assert sorted(map(tuple, near_vectors.near_vectors(make(rows)).collect())) == plain(rows)
    assert near_vectors.near_vectors(make([])).count() == 0


def test_each_length_is_compared(spark):
    long = [(1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [2.0, 0.1, 0.0])]
    short = [(4, [1.0, 0.0]), (5, [1.0, 0.0]), (6, [0.0, 1.0])]
    alone = [(7, [1.0, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame(long + short + alone, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, near_vectors.near_vectors(table).collect())) == plain(long) + plain(short) + plain(alone)
