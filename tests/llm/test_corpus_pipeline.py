"""The stages of the corpus pipeline, one by one and together, on small tables that the test makes up."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeö", k=rng.randint(2, 7))) for _ in range(n)]


def _frame(spark, texts: dict[int | None, str | None], **columns: str):
    rows = [(i, t, columns.get("lang", "en"), columns.get("source", "web"), len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def test_passages_of_earlier_documents_are_cut_and_emptied_documents_go(spark):
    passage, own, more = _words(1, 60), _words(2, 20), _words(3, 80)
    texts = {1: " ".join(passage + more), 2: " ".join(own + passage), 3: " ".join(passage), 4: None, 5: "", 6: "short text", 7: "short text"}
    kept = corpus_pipeline.cut_repeats(spark, _frame(spark, texts).selectExpr("*", "1 AS n_words"), "")
    assert kept.columns == list(corpus_pipeline.COLUMNS)
    found = {r.doc_id: (r.text.split(), r.n_chars - len(r.text)) for r in kept.collect()}
    assert found == {1: (passage + more, 0), 2: (own, 0), 6: (["short", "text"], 0), 7: (["short", "text"], 0)}


def test_mixing_returns_documents_as_they_were(spark):
    texts = {i: " ".join(_words(i, 30)) for i in range(2_000)}
    docs = _frame(spark, {i: t for i, t in texts.items() if i % 10}).unionByName(_frame(spark, {i: t for i, t in texts.items() if i % 10 == 0}, source="books"))
    kept = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert {r.text == texts[r.doc_id] and r.source == ("web" if r.doc_id % 10 else "books") for r in kept} == {True}
    counts = Counter(r.source for r in kept)
    # The tempered share of the small source lies between its own share and a half.
    assert counts["books"] / len(kept) == pytest.approx(200**0.7 / (200**0.7 + 1800**0.7), abs=0.03) and abs(len(kept) - 1_400) < 100


def test_encoded_documents_hold_the_ids_of_the_tokenizers_library(spark):
    texts = {1: "it's two  words\n\n", 2: None, 3: "", 4: "漢字 \U0001f600 " * 50}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = corpus_pipeline.encode(spark, _frame(spark, texts), "").collect()
    assert {r.doc_id: (r.token_ids, r.text) for r in rows} == {i: (library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in texts.items()}
    assert all(r.n_tokens == len(r.token_ids) for r in rows)


def test_a_run_drops_junk_and_copies_and_keeps_clean_documents(spark, tmp_path):
    """Prose of made-up words is good; junk repeats a few capitals."""
    good = {i: " ".join(_words(100 + i, 80)) for i in range(0, 600, 2)}
    junk = {i: " ".join(random.Random(i).choices(["BUY", "NOW", "$$$", "CLICK"], k=80)) for i in range(1, 600, 2)}
    copies = {1_000 + i: good[i] for i in range(0, 100, 2)}
    folder = str(tmp_path)
    _frame(spark, good | junk | copies).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i in good), 0) for i in good | junk], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in rows}
    # One source, language and topic: documents are sampled at the rate that the mix keeps.
    assert kept <= set(good) and 0.6 < len(kept) / len(good) < 0.8
    assert all(r.text == good[r.doc_id] for r in rows)
