"""Token ids of whole texts against the tokenizer itself, and the way back."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeshore.llm.bpe import TreeEncoder, decode_ids, encode_texts
from lakeshore.llm.packing import default_tokenizer

PIECES = ["a", "aa", "th", "ing", "é", "é", "你", "'s", "!", "...", "7", "İ", "ß", " ", " ", "\n", "<|endoftext|>", "<|", "\x00"]


@pytest.fixture(scope="module")
def encoder():
    return TreeEncoder(default_tokenizer(), 64)


def of_library(encoder, text):
    return encoder.tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(parts=st.lists(st.sampled_from(PIECES), max_size=400))
def test_words_equal_the_library(encoder, parts):
    text = "".join(parts)
    assert np.frombuffer(encoder.words(text.encode()), "<u4").tolist() == of_library(encoder, text)


@settings(max_examples=100, deadline=None)
@given(left=st.text("abhint", min_size=1, max_size=300), right=st.text("abhint", min_size=1, max_size=300))
def test_joined_halves_equal_the_whole(encoder, left, right):
    both = [[t.id for t in encoder.tokenizer.model.tokenize(x)] for x in (left, right, left + right)]
    assert encoder.join(*both[:2]) == both[2]


def test_documents_of_every_kind(spark):
    """Long texts are cut at white space, inside runs without any, and inside single pieces."""
    texts = [None, "", " \n\t", "Short text's end.", "the thing " * 50, "a" * 1000, "thinginthe" * 77, "x1" * 400,
             "é" * 500 + " end", "<|endoftext|>" * 30, "go " * 40 + "interestingly" * 40 + "!" * 90 + " stop", "Short text's end."]
    rows = [(k % 11 if k else None, t, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    encoded = encode_texts(docs, default_tokenizer(), part_bytes=64, decode=True)
    found = encoded.select("id", "ids", "decoded", decode_ids(encoded["ids"], default_tokenizer()).alias("text")).collect()
    encoder = TreeEncoder(default_tokenizer())
    expected = [(name, of_library(encoder, text or "")) for name, text, _ in rows]
    ids = [(r.id, np.frombuffer(r.ids, "<u4").tolist()) for r in found]
    assert sorted(ids, key=str) == sorted(expected, key=str)
    assert all(r.decoded == r.text == encoder.tokenizer.decode(i, skip_special_tokens=False) for r, (_, i) in zip(found, ids))


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).collect() == []


def test_landed_documents(spark, sf_small):
    encoder = TreeEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = {r.id: r.ids for r in encode_texts(docs, default_tokenizer(), part_bytes=5000).collect()}
    assert {k: np.frombuffer(v, "<u4").tolist() for k, v in found.items()} == {k: of_library(encoder, t or "") for k, t in texts.items()}
