"""Every column of the corpus queries against plain versions, over small tables with odd rows that the test makes up."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import struct
import zlib

import pytest
import xxhash

from tidemark.llm import queries

BLANK = "[\x20\x09-\x0d]+"


def _words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeÖZ", k=rng.randint(2, 7))) for _ in range(n)]


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base, passage = _words(1, 400), _words(2, 60)
    changed = base[:200] + ["changed"] + base[201:]
    made = {5 * i: " ".join(_words(10 + i, 30 + i)) for i in range(20)}
    made |= {201: " ".join(base), 202: " ".join(base), 203: " ".join(changed), 204: " ".join(base).upper(), 205: "\n".join(base)}
    made |= {301: " ".join(_words(90, 9) + passage), 302: " ".join(passage + _words(91, 9)), 303: " ".join(passage[:50] + passage[:50])}
    return made | {-4: None, 401: "", 402: " \t\n", 403: "one", 404: "two words", 405: "漢字\xa0x \U0001f600", 406: "a " * 300, 1 << 40: " ".join(_words(92, 20_000))}


@pytest.fixture(scope="module")
def vectors() -> dict[int, list | None]:
    rng = random.Random(3)
    made = {i: [round(rng.gauss(0, 1), 1) for _ in range(4)] for i in range(230)}
    return made | {300: made[0], 350: None, 400: [math.nan] * 4, 450: [1.0, None, 1.0, 1.0], 500: [math.inf, 0.0, 0.0, 0.0], 550: [0.0] * 4}


@pytest.fixture(scope="module")
def pages() -> dict[int, str | None]:
    return {1: "<p>é</p>", 2: "<p>é</p>", 9: "<p>é</p>", 3: None, 4: "", 5: "<b>" * 90_000, 6: "\r\n\r\nWARC/1.1\r\n"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts, vectors, pages) -> str:
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").write.parquet(f"{root}/embeddings.parquet")
    spark.createDataFrame([(i, f"http://a.example/{i}", h) for i, h in pages.items()], "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    return root


def _rows(frame, *columns: str) -> dict:
    """The other columns of each row by its first, which must be unique."""
    rows = [tuple(r) for r in frame.select(*columns).collect()]
    found = {r[0]: r[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def _simhash(text: str | None) -> int:
    words = [w for w in re.split(BLANK, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(words)
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, folder, texts):
    prints = {i: _simhash(t) for i, t in texts.items()}
    root = {i: i for i in prints}
    for _ in prints:
        root = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    got = _rows(queries.near_duplicates(spark, folder), "doc_id", "fingerprint", "component_id")
    assert got == {i: (f"{prints[i]:016x}", root[i]) for i in prints}
    assert got[205][1] == got[202][1] == 201 and got[402][1] == -4


def test_fingerprints_of_edited_texts(spark, folder, texts):
    got = _rows(queries.document_fingerprints(spark, folder), "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
    order = sorted(texts)
    assert sorted(got) == order
    for i, following in zip(order, order[1:] + order[:1]):
        text, after = texts[i] or "", texts[following] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        n_chars, digest, own, changed, near_edited, near_next = got[i]
        assert (n_chars, digest) == (len(text), _sha256(edited))
        assert (own == changed) == (text == edited) and (own == got[following][2]) == (text == after)
        assert 0 <= near_next <= 1 and 0 <= near_edited <= 1 and (text != edited or near_edited == 1) and (text != after or near_next == 1)


def test_archived_pages(spark, folder, pages):
    payloads = {i: (h or "").encode() for i, h in pages.items()}
    origin = {p: max(i for i in payloads if payloads[i] == p) for p in payloads.values()}
    expected = {
        i: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), *(("response", None) if origin[p] == i else ("revisit", origin[p]))) for i, p in payloads.items()}
    assert _rows(queries.archived_pages(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == expected


def test_token_digests(spark, folder, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    expected = {i: (len(x), _sha256(",".join(map(str, x))), _sha256(library.decode(x, skip_special_tokens=False))) for i, x in ids.items()}
    assert _rows(queries.token_digests(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_kept_passages(spark, folder, texts):
    split = {i: [w for w in re.split(BLANK, texts[i] or "") if w] for i in sorted(texts)}
    first, expected = {}, {}
    for i, words in split.items():
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k : k + 50]), i)
    for i, words in split.items():
        gone = {j for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < i for j in range(k, k + 50)}
        expected[i] = (len(words), len(gone), _sha256(" ".join(w for k, w in enumerate(words) if k not in gone)))
    assert expected[302][1] == 60 and expected[303][1] == 100 and expected[406][1] == 0
    assert _rows(queries.kept_passages(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_nearest_vectors(spark, folder, vectors):
    single = lambda x: struct.unpack("f", struct.pack("f", x))[0]
    known = {i: [math.floor(256 * single(x)) for x in v] for i, v in vectors.items() if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    for q in (i for i in known if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(v, known[q])), i) for i, v in known.items() if i != q)
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    got = [tuple(r) for r in queries.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect()]
    assert len(got) == len(expected) == 35 and set(got) == expected


def test_predicted_languages(spark, folder, texts):
    got = _rows(queries.language_predictions(spark, folder), "doc_id", "held_out", "lang_pred", "score")
    assert {i: r[0] for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts}
    assert {i: r[1] for i, r in got.items()} == {i: "en" if any(c.isalpha() for c in t or "") else "und" for i, t in texts.items()}
    assert all(0 <= r[2] <= 1 for r in got.values())


@pytest.mark.parametrize("scored, threshold", [(queries.quality_scores, 0.7), (queries.toxicity_scores, 0.3)])
def test_scores_ignore_labels_of_held_out_documents(spark, folder, texts, tmp_path, scored, threshold):
    found = []
    for flipped in (0, 1):
        root = tmp_path / str(flipped)
        root.mkdir()
        os.symlink(f"{folder}/documents.parquet", root / "documents.parquet")
        held_out = {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in texts}
        rows = [(i, (i % 2) ^ (flipped & held_out[i]), (i % 2) ^ (flipped & held_out[i])) for i in texts]
        spark.createDataFrame(rows, "doc_id long, quality int, toxic int").coalesce(1).write.parquet(str(root / "labels.parquet"))
        found.append(_rows(scored(spark, str(root)), "doc_id", "held_out", "score", "predicted"))
        assert {i: r[0] for i, r in found[-1].items()} == held_out
        assert all(0 <= r[1] <= 1 and r[2] == int(r[1] >= threshold) for r in found[-1].values())
    assert found[0] == found[1]
