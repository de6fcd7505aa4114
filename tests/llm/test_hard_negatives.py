"""Hard-negative mining against a plain search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain_search(rows, anchors, positives=5, negatives=5, percent=80):
    """Every anchor against every row, one pair at a time."""
    sound = [(i, [int(np.floor(float(np.float32(x)) * 256)) for x in v], label) for i, v, label, _ in rows
             if i is not None and v and label is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for a, va, la in sound:
        if not anchors(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(va, vb)), b, lb) for b, vb, lb in sound if len(vb) == len(va))
        for p, pid, _ in [s for s in scores if s[2] == la and s[1] != a][:positives]:
            found = [(n, nid) for n, nid, lb in scores if lb != la and percent * -p <= 100 * -n <= 100 * -p][:negatives]
            out += [(a, pid, k, nid, -p, -n) for k, (n, nid) in enumerate(found, 1)]
    return sorted(out)


def mined(spark, rows, parts=3, **options):
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(parts), F.col("vec_id") % 4 == 0, **options)
    return sorted(tuple(r) for r in found.collect())


def vectors(seed, count, size=4, labels=3, steps=3):
    """Coarse components, so that many scores tie."""
    draw = np.random.default_rng(seed)
    return [(k, (draw.integers(-1, steps, size) / 4).tolist(), int(draw.integers(labels)), "x") for k in range(count)]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_plain_search_with_ties(spark, seed):
    rows = vectors(seed, 150)
    assert mined(spark, rows) == plain_search(rows, lambda i: i % 4 == 0) != []


def test_blocks_of_anchors_and_other_limits(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_BYTES", 300)
    rows = vectors(3, 60)
    assert mined(spark, rows, positives=2, negatives=3, least_percent=50) == plain_search(rows, lambda i: i % 4 == 0, 2, 3, 50)


def test_odd_rows(spark):
    rows = vectors(4, 40) + [
        (None, [1.0] * 4, 1, "x"), (100, None, 1, "x"), (104, [1.0] * 4, None, "x"), (108, [float("nan")] * 4, 1, "x"),
        (112, [None, 1.0, 1.0, 1.0], 1, "x"), (116, [float("inf")] * 4, 1, "x"), (120, [], 1, "x"), (124, [0.0] * 4, 1, "x"),
        (128, [0.5, 0.5], 1, "x"), (129, [0.5, 0.5], 1, "x"), (130, [0.5, 0.4], 2, "x"), (132, [-0.5, 0.2], 2, "x")]
    found = mined(spark, rows)
    assert found == plain_search(rows, lambda i: i % 4 == 0)
    assert any(r[:4] == (128, 129, 1, 130) for r in found)


def test_empty_table_and_table_without_anchors(spark):
    assert mined(spark, []) == []
    assert mined(spark, vectors(5, 3)[1:]) == []


def test_very_large_components_stay_exact():
    a, b = np.array([[2.0 ** 30, 3.0]]), np.array([[2.0 ** 30, 5.0], [2.0 ** 60, 1.0]])
    assert hn.products(a, b).tolist() == [[2 ** 60 + 15, 2 ** 63 - 1]]
