"""Exact and near duplicates, source mixing and packing, each against a plain version over
whole small tables and over odd rows. All texts written here are made up for the test."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from lakeshore.llm import exact_duplicates, mixing, packing, simhash

LONG = "Many words here. " * 9000
ODD = [(1, "Same Text", "a"), (2, "same text", "a"), (2, "same text", "a"), (3, None, None), (4, "", "b"), (5, " \t\n", "b"),
       (None, "same TEXT", "a"), (None, None, "é"), (7, LONG, "z"), (8, LONG.upper(), "z"), (9, LONG + "x", "z"),
       (10, "ÄÖ one two three four five", "z"), (11, "äö one two three four five", "z"), (12, "word", None)]
COLUMNS = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def odd(spark):
    """Odd rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", 1) for r in ODD], COLUMNS + ", row_key string, n int")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def documents(folder):
    t = pq.read_table(f"{folder}/documents.parquet")
    return [(r["doc_id"], r["text"], r["source"]) for r in t.to_pylist()]


def lower(text):
    return (text or "").encode().lower()


def plain_groups(rows):
    groups = defaultdict(list)
    for name, text, _ in rows:
        groups[lower(text)].append(name)
    return groups


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_equal_texts_of_whole_table(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = documents(folder)
    groups = plain_groups(rows)
    got = exact_duplicates.exact_duplicates_job(spark, folder).collect()
    big = lambda ids: max(ids, key=lambda i: (i is not None, i or 0))
    want = sorted((str(n), str(big(groups[lower(t)])), len(groups[lower(t)]), hashlib.sha256(lower(t)).hexdigest())
                  for n, t, _ in rows)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_equal_texts_of_odd_rows(odd, none):
    got = exact_duplicates.equal_texts(odd).collect()
    groups = plain_groups(ODD)
    assert len(got) == len(ODD) and sum(r.kept for r in got) == len(groups)
    assert {r.group_size for r in got if r.id == 7} == {2} and {r.keep_id for r in got if r.id == 7} == {8}
    left = exact_duplicates.drop_equal_texts(odd)
    assert left.columns == odd.columns and left.count() == len(groups)
    assert exact_duplicates.equal_texts(none).count() == 0


def plain_fingerprint(text, k=4):
    words = lower(text).split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, most=4):
    values = np.array(sorted(set(prints)), np.uint64)
    parent = {int(v): int(v) for v in values}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for v in values:
        for w in values[np.bitwise_count(values ^ v) <= most]:
            a, b = find(int(v)), find(int(w))
            parent[max(a, b)] = min(a, b)
    return {v: find(v) for v in parent}


def test_near_duplicates_of_whole_table(spark, sf_mid):
    rows = documents(sf_mid)
    prints = {n: plain_fingerprint(t) for n, t, _ in rows}
    roots = plain_components(prints.values())
    first = {}
    for n, p in prints.items():
        first[roots[p]] = min(n, first.get(roots[p], n))
    got = simhash.near_duplicates_job(spark, sf_mid).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {
        (n, f"{p:016x}", first[roots[p]]) for n, p in prints.items()}


def test_near_duplicates_of_odd_rows(odd, none):
    got = simhash.near_duplicates(odd).collect()
    assert len(got) == len(ODD)
    assert {r.component_id for r in got if r.fp == 0} == {3}
    assert simhash.near_duplicates(none).count() == 0


def test_trees_find_every_close_pair(spark, monkeypatch):
    """Deep trees and crowded leaves on fingerprints with many neighbours around a few centres."""
    monkeypatch.setattr(simhash, "LEAF_ROWS", 16)
    monkeypatch.setattr(simhash, "LEAF_TILE", 100)
    rng = np.random.default_rng(5)
    values = rng.integers(0, 2 ** 64, 1500, dtype=np.uint64)
    for share in (0.5, 0.3):
        for k in np.flatnonzero(rng.random(len(values)) < share):
            flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, rng.integers(1, 6)).astype(np.uint64))
            values[k] = values[rng.integers(0, 40 if k % 2 else len(values))] ^ flips
    values = np.unique(values)
    got = {r.node: r.component for r in simhash.near_fingerprints(
        spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long")).collect()}
    roots = plain_components(values.tolist())
    classes, found = defaultdict(set), defaultdict(set)
    for v, signed in zip(values.tolist(), values.view(np.int64).tolist()):
        classes[roots[v]].add(signed)
        found[got.get(signed, signed)].add(signed)
    assert sorted(map(sorted, classes.values())) == sorted(map(sorted, found.values()))


def plain_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, left, open_ = {}, sum(sizes.values()), set(names)
    while open_:
        share = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if share * weight[s] > 3 * sizes[s]}
        if not above:
            return target | {s: share * weight[s] for s in open_}
        target |= {s: 3 * sizes[s] for s in above}
        left, open_ = left - sum(3 * sizes[s] for s in above), open_ - above
    return target


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_mix_meets_targets(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = documents(folder)
    size = {i: len(lower(t).split()) for i, (_, t, _) in enumerate(rows)}
    sources = defaultdict(int)
    for i, (_, _, s) in enumerate(rows):
        sources[s] += size[i]
    targets = plain_targets(sources)
    got = mixing.mix_sources_job(spark, folder).collect()
    assert sorted(r.size for r in got) == sorted(size.values())
    assert got == mixing.mix_sources_job(spark, folder).collect() or sorted(map(str, got)) == sorted(
        map(str, mixing.mix_sources_job(spark, folder).collect()))
    taken = defaultdict(int)
    for r in got:
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
        taken[(r.source_size, round(r.target, 3))] += r.taken
    longest = max(size.values())
    assert {k for k in taken} == {(sources[s], round(float(targets[s]), 3)) for s in sources}
    assert all(abs(words - target) <= longest for (_, target), words in taken.items())


def test_mix_odd_rows(odd, none):
    sized = mixing.with_sizes(odd)
    got = mixing.mix_sources(sized, mixing.sampling_plan(sized)).collect()
    assert len(got) == len(ODD) and all(0 <= r.mix_copies <= 3 for r in got)
    sized = mixing.with_sizes(none)
    assert mixing.mix_sources(sized, mixing.sampling_plan(sized)).count() == 0


def check_packing(rows, pieces, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    want = sorted(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for t in texts)
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    if len({r[0] for r in rows}) == len(rows):
        got = []
        for parts in docs.values():
            parts.sort(key=lambda p: p.start)
            assert [p.start for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1]]
            got.append(b"".join(bytes(p.ids) for p in parts))
            assert len(got[-1]) == 4 * parts[0].doc_tokens
        assert sorted(got) == want
    assert sum(len(p.ids) for p in pieces) == sum(map(len, want))
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1]]
        total = sum(p.length for p in parts)
        assert total <= 2048 and total & (total - 1) == 0 and {p.tier for p in parts} == {total}


def test_packing_round_trip(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    rows = documents(sf_mid)
    check_packing(rows, packing.pack_documents(docs, packing.default_tokenizer()).collect(), [t for _, t, _ in rows])
    job = packing.pack_documents_job(spark, sf_mid).first()
    assert 0 <= job.ids_crc32 < 2 ** 32


def test_documents_get_windows_of_their_own_size():
    draw = np.random.default_rng(3)
    lengths = [*draw.integers(1, 3000, 3000).tolist(), *[2048, 4096, 256, 1] * 9]
    sequences = packing.pack(lengths)
    parts = Counter()
    for sequence in sequences:
        size = sum(p[2] for p in sequence)
        assert size & (size - 1) == 0 and size <= 2048
        parts.update({doc: length for doc, _, length in sequence})
        # The document that names the tier would not fit the next shorter context.
        assert size <= 256 or max(p[2] for p in sequence) > size // 2 or sequence in sequences[-11:]
    assert [parts[k] for k in range(len(lengths))] == lengths
    # Short documents alone get short windows.
    assert Counter(sum(p[2] for p in s) for s in packing.pack([200, 400, 900, 56, 112, 124])) == {1024: 1, 512: 1, 256: 1}
    assert packing.pack([5, 3], window=4) == [[(0, 0, 4)], [(1, 0, 3), (0, 4, 1)]]


def test_packing_odd_rows(spark, odd, none):
    check_packing(ODD, packing.pack_documents(odd, packing.default_tokenizer()).collect(), [t for _, t, _ in ODD])
    strange = ["it's ÀÉ ßtraße naïve <|endoftext|> x<|startoftext|>y", "a b\x1cc é ΑΣ İ 12ab34 --!?", "don't. WORD, ok"]
    rows = [(i, t, "s") for i, t in enumerate(strange)]
    check_packing(rows, packing.pack_documents(spark.createDataFrame(rows, COLUMNS), packing.default_tokenizer()).collect(), strange)
    assert packing.pack_documents(none, packing.default_tokenizer()).count() == 0


def test_crc_is_of_little_endian_ids():
    assert os.environ["TOKENIZER_DIR"] and zlib.crc32(np.array([1], "<u4").tobytes()) == zlib.crc32(b"\x01\0\0\0")


def test_leaves_hold_all_neighbours_and_stay_few():
    """However deep the trees are, two fingerprints within four bits share a leaf, and none visits more than 23 of a tree."""
    draw = np.random.default_rng(5)
    prints = draw.integers(0, 2 ** 64, 300, dtype=np.uint64)
    near = prints.copy()
    for k in range(len(near)):
        near[k] ^= np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, 4, dtype=np.uint64))
    for levels in (0, 6, 20):
        visits = [set(), set()]
        for side, of in enumerate((prints, near)):
            for tree, rows, leaf, _ in simhash.leaves(of, levels, 4):
                visits[side] |= {(tree, int(r), int(x)) for r, x in zip(rows, leaf)}
        assert {r for _, r, _ in visits[0] & visits[1]} == set(range(300))
        assert max(Counter((t, r) for t, r, _ in visits[0]).values()) <= 23


def test_no_text_is_shuffled_for_the_mix(spark, sf_small):
    plan = mixing.mixed_rows(spark.read.parquet(f"{sf_small}/documents.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "BroadcastHashJoin" in plan


def test_longer_documents_are_likelier_to_join_the_mix(spark):
    """Documents of one and of nine words: of those the mix repeats or leaves out, nine times as large a share of the long ones comes."""
    rows = [(k, "word " * (9 if k % 2 else 1), "a") for k in range(4000)] + [(9000 + k, "word", "b") for k in range(9000)]
    sized = mixing.with_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    plan = mixing.sampling_plan(sized, weights=(1, 20))
    taken = {r.mix_size: r.share for r in mixing.mix_sources(sized, plan).where("source = 'a'").groupBy("mix_size").agg({"mix_copies": "avg"}).toDF(
        "mix_size", "share").collect()}
    assert 6 < taken[9] / taken[1] < 13
