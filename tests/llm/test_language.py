"""Language identification: backing off, odd texts and accuracy on held-out documents."""

from __future__ import annotations

import numpy as np

from tidemark.llm import language, queries

ROWS = [(1, "the cat and the dog", "en"), (2, "the ending", "en"), (3, "le chat et le chien", "fr"), (4, None, "fr"), (5, "le chaton", None)]


def _model(spark, rows=ROWS, **sizes):
    return language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), **sizes)


def test_held_out_documents_are_recognised(spark, small):
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang").collect()}
    found = queries.language_predictions(spark, small).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(truth)
    held_out = [r["lang_pred"] == truth[r["doc_id"]] for r in found if r["held_out"]]
    assert len(held_out) > 100 and np.mean(held_out) >= 0.98
    assert all(0 <= r["score"] <= 1 for r in found)


def test_known_words_decide_before_their_parts(spark):
    model = _model(spark)
    assert model.languages == ("en", "fr")
    assert b"the" in model.words and b"chaton" not in model.words  # its language is unknown
    # The word itself is French, though most of its letters are in English words too.
    assert language.predict(model, "et")[0] == "fr"


def test_unknown_words_use_the_longest_known_ngrams(spark):
    model = _model(spark)
    longest = [model.grams[g] for g in (" cha", "chat")]
    assert language.known_parts(model, "chatons") == longest
    assert np.allclose(language.evidence(model, [b"chatons"] * 2), 2 * model.scores[longest].mean(axis=0))
    # No n-gram of two letters or more is known: single letters decide.
    assert language.known_parts(model, "qtq") == [model.grams["t"]]
    assert language.known_parts(model, "жщ") == []


def test_words_are_letters_with_their_marks():
    assert language.words_of("L’Été, e\u0301t²é… 12x «où»") == [w.encode() for w in ("l", "été", "e\u0301t", "é", "x", "où")]


def test_odd_texts_have_a_result(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (2, "", "b"), (3, "12 + 3 = !", "c"), (4, "the " * 200_000, "d"), (5, "жщ", "e")], "doc_id long, text string, Lang_Pred string")
    found = sorted(tuple(r) for r in language.with_language(docs, _model(spark)).select("doc_id", "lang_pred", "lang_score").collect())
    assert found == [(1, "und", 0.0), (1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0), (4, "en", 1.0), (5, "en", 0.5)]
    untaught = _model(spark, [(1, "text", None)])
    assert {r["lang_pred"] for r in language.with_language(docs, untaught).collect()} == {"und"}
    assert language.with_language(docs.limit(0), untaught).collect() == []


def test_model_size_is_bounded(spark):
    model = _model(spark, max_words=2, max_grams=3)
    assert set(model.words) == {b"the", b"le"}
    assert len(model.grams) == 3 * len(language.LENGTHS)
