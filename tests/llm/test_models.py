"""Language and quality models: accuracy on documents kept from training, and odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq

from lakeshore.llm import language, quality


def test_language_of_held_out_documents(spark, sf_mid):
    truth = {r["doc_id"]: r["lang"] for r in pq.read_table(f"{sf_mid}/documents.parquet").to_pylist()}
    got = language.document_language_job(spark, sf_mid).collect()
    assert len(got) == len(truth) and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and truth[r.doc_id]]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.97


def test_language_of_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 !", None), (5, "", "de")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, name int")
    got = language.identify_language(docs, language.train_language(docs)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["en", "de", "und", "und", "und"]
    assert language.train_language(docs.limit(0)) is None
    assert {r.lang_pred for r in language.identify_language(docs, None).collect()} == {"und"}


def test_unsure_answers_are_told_from_sure_ones():
    """Texts in two made-up languages; a third of them mix both and are labelled at random, so no model can know them."""
    rng = np.random.default_rng(4)
    words = {"a": [f"ka{x}o" for x in "bdfglmnprst"], "b": [f"ui{x}ez" for x in "bdfglmnprst"]}

    def draw(count):
        for k in range(count):
            name, is_mixed = "ab"[rng.integers(2)], k % 3 == 0
            yield " ".join(rng.choice(words["a"] + words["b"] if is_mixed else words[name], 20)).encode(), name, is_mixed

    texts, names, _ = zip(*draw(900))
    model = language.fit([language.counted_subwords(text) for text in texts], list(names))
    table, seen = model.table(), []
    for text, name, is_mixed in draw(600):
        odds = language.probabilities(text, table)
        seen.append((odds.max() >= model.sure_from, model.languages[odds.argmax()] == name, is_mixed))
    sure, right, mixed = np.array(seen).T
    assert right[~mixed].all() and right[mixed].mean() < 0.7
    assert sure[~mixed].mean() > 0.9 and sure[mixed].mean() < 0.1 and right[sure].mean() > 0.96


def test_long_texts_are_read_whole(monkeypatch):
    text = b"ab cde. Fgh\xc3\xa9 " * 50
    whole = np.sort(np.concatenate(list(language.subwords(text))))
    monkeypatch.setattr(language, "BLOCK", 64)
    assert np.array_equal(whole, np.sort(np.concatenate(list(language.subwords(text)))))


def test_quality_of_held_out_documents(spark, sf_mid):
    truth = {r["doc_id"]: r["quality"] for r in pq.read_table(f"{sf_mid}/labels.parquet").to_pylist()}
    got = quality.document_quality_job(spark, sf_mid).collect()
    assert len(got) == pq.read_table(f"{sf_mid}/documents.parquet").num_rows
    held = [r for r in got if r.held_out and truth.get(r.doc_id) is not None]
    assert np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.93


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 0), (3, "word " * 30_000, None), (3, "x", 1)], "doc_id long, text string, quality int")
    model = quality.train_quality(docs)
    scores = [r[0] for r in docs.select(quality.quality_score(docs["text"], model)).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert quality.train_quality(docs.limit(0)).score(np.array([1]), np.array([1.0])) == 0.5


def test_pairs_are_summed_in_linear_time():
    rng = np.random.default_rng(1)
    model = quality.FactorisationMachine(rng.normal(size=50), rng.normal(size=(50, 3)))
    ids, values = np.array([3, 7, 20, 41]), np.array([0.5, 0.1, 0.3, 0.7])
    pairs = sum(model.factors[a] @ model.factors[b] * values[i] * values[j]
                for i, a in enumerate(ids) for j, b in enumerate(ids) if i < j)
    assert np.isclose(model.score(ids, values), 1 / (1 + np.exp(-(model.linear[ids] @ values + pairs))))
