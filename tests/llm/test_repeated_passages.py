"""Removal of repeated passages against a plain version over whole small tables and made-up odd rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from lakeshore.llm import repeated_passages as rp


def plain(rows, length=20):
    texts = [(n, (t or "").encode().split()) for n, t in rows]
    first = {}
    for k, (n, words) in sorted(enumerate(texts), key=lambda r: r[1][0]):
        for i in range(len(words) - length + 1):
            first.setdefault(tuple(words[i:i + length]), (k, i))
    out = []
    for k, (n, words) in enumerate(texts):
        gone = set()
        for i in range(len(words) - length + 1):
            if first[tuple(words[i:i + length])] != (k, i):
                gone.update(range(i, i + length))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((n, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("chunk", [3_000, rp.CHUNK_WORDS])
def test_whole_table(spark, sf_mid, monkeypatch, chunk):
    monkeypatch.setattr(rp, "CHUNK_WORDS", chunk)
    rows = [(r["doc_id"], r["text"]) for r in pq.read_table(f"{sf_mid}/documents.parquet").to_pylist()]
    assert sorted(map(tuple, rp.remove_repeats_job(spark, sf_mid).collect())) == plain(rows)


def test_odd_rows(spark, odd_dir):
    words = " ".join(f"w{i}" for i in range(30))
    rows = [(1, words), (2, "x\ty " + words + "\n" + words), (3, None), (4, ""), (5, " ".join(["same"] * 50)), (6, "W0 " + words[3:])]
    make = lambda r: spark.createDataFrame([(*x, 1, 2) for x in r], "doc_id long, text string, doc int, tag int")
    got = rp.remove_repeats(make(rows)).collect()
    assert sorted((r.id, r.n_words, r.n_removed, hashlib.sha256(r.kept.encode()).hexdigest()) for r in got) == plain(rows)
    assert rp.remove_repeats(make([])).count() == 0
    twice = rp.remove_repeats(make([(7, words), (7, words), (None, words), (None, None)])).collect()
    assert sorted((str(r.id), r.n_removed) for r in twice) == [("7", 0), ("7", 0), ("None", 0), ("None", 30)]
    assert rp.remove_repeats_job(spark, odd_dir).count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()


def test_windows_of_a_common_phrase_are_spread(spark, monkeypatch):
    """Texts made up for the test: each holds the same phrase between words of its own, and some repeat an earlier one."""
    monkeypatch.setattr(rp, "BUCKET_BYTES", 2400)
    monkeypatch.setattr(rp, "SAMPLED", 1)
    phrase = " ".join(f"p{i}" for i in range(15))
    rows = [(k, " ".join(f"a{k % 280}_{i}" for i in range(9)) + f" {phrase} " + " ".join(f"b{k % 280}_{i}" for i in range(9))) for k in range(300)]
    docs = spark.createDataFrame([(k, 0, t.encode()) for k, t in rows], "doc long, tag int, text binary")
    crowded = rp.crowded_minimizers(docs, 20, 8)
    assert len(crowded[0])
    chunk = [(k, 0, np.array([xxhash.xxh3_64_intdigest(w) for w in t.split()], np.uint64)) for k, t in rows]
    sizes = [len(rp._unpacked(found)[1]) for bucket, found in rp.chunk_edges(chunk, 20, 8, 64, crowded) if bucket is not None]
    assert max(sizes) < sum(sizes) / 8
    got = rp.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id, r.n_words, r.n_removed, hashlib.sha256(r.kept.encode()).hexdigest()) for r in got) == plain(rows)
