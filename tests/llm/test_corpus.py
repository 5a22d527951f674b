"""Corpus operators against plain versions, on small invented rows with nulls, empty texts, repeats and clashing columns."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import bpe, classify, extract, fingerprints, mixing, repeats, search, simhash, warc
from tidemark.llm.queries import followed, quality_scores
from tidemark.llm.subword import Features, score, train
from tidemark.operators.components import components

DOCS = "doc_id long, text string, score string, `n_words` string"


def _words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeö", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    shared, base = _words(1, 70), _words(2, 200)
    made = {i: " ".join(_words(10 + i, 60 + i)) for i in range(12)}
    made |= {20: " ".join(base), 21: " ".join(base), 22: " ".join(base[:150] + ["changed"] + base[150:])}
    made |= {30: " ".join(_words(50, 9) + shared + _words(51, 9)), 31: "\n".join(_words(52, 4) + shared)}
    return made | {40: None, 41: "", 42: " \t ", 43: "one", 44: "x " * 400, 45: " ".join(_words(60, 40_000))}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "kept apart", "clash") for i, t in texts.items()], DOCS)


def test_repeats_match_a_direct_search(docs, texts):
    first, expected = {}, {}
    split = {i: (t or "").split() for i, t in sorted(texts.items())}
    for i, words in split.items():
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k : k + 50]), i)
    for i, words in split.items():
        gone = set()
        for k in range(len(words) - 49):
            if first[tuple(words[k : k + 50])] < i:
                gone.update(range(k, k + 50))
        expected[i] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    got = {r.doc_id: (r.n_words, r.n_removed, (r.text or "").split()) for r in repeats.without_repeats(docs).collect()}
    assert got == expected and got[21][1] == 200 and got[31][1] == 70


def test_near_duplicates_match_all_pairs(docs, texts):
    prints = {i: simhash.fingerprint(t) for i, t in texts.items()}
    root = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], root[i]) for i in prints} and got[21][1] == 20


def test_one_row_of_each_near_duplicate_stays(spark):
    a, b, c, d = (" ".join(_words(300 + i, 80)) for i in range(4))
    rows = [(1, a), (1, a), (2, a), (3, b), (None, b), (None, c), (None, c), (None, d)]
    frame = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_first_copies(spark, frame, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, a), (3, b), (0, c), (0, d)])


def test_kept_documents_are_those_predicted_good(spark, small):
    good = {r.doc_id for r in quality_scores(spark, small).where("predicted = 1").collect()}
    kept = corpus_pipeline.keep_quality(spark, spark.read.parquet(f"{small}/documents.parquet"), small)
    assert {r.doc_id for r in kept.select("doc_id").collect()} == good


def test_linked_keeps_every_connection(spark):
    rng = random.Random(4)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    bits = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for s in seeds for _ in range(12)}
    rows = [(b - (1 << 64) if b >> 63 else b, i) for i, b in enumerate(sorted(bits))]
    got = {r.node: r.root for r in components(simhash.linked(spark.createDataFrame(rows, "fingerprint long, id long"), 3, tile_rows=2)).collect()}
    root = list(range(len(rows)))
    for _ in range(8):
        root = [min(root[j] for j, (other, _) in enumerate(rows) if ((b ^ other) % (1 << 64)).bit_count() <= 3) for b, _ in rows]
    assert all(got.get(i, i) == r for i, r in enumerate(root))


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}


def test_tokens_equal_the_tokenizers_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    odd = {i: t for i, t in enumerate(["it's  two\n\nlines <|endoftext|> end ", " é漢字 \U0001f600 ½", "a b　 c\0 d", "z" * 3000])}
    coder = bpe.Bpe(open(path, encoding="utf-8").read())
    for text in odd.values():
        ids = coder.encode(text).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids and coder.decode(ids) == text
    got = {r.doc_id: (r.token_ids, r.text) for r in bpe.with_decoded(bpe.with_token_ids(docs, path), path).collect()}
    assert got == {i: (library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in texts.items()}


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(700, 6)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 6), (902, [None] * 6), (903, vectors[0].tolist())]
    frame = search.scaled(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in search.top_k(frame, F.col("vec_id") % 50 == 0, shard_rows=200, query_rows=5).collect()}
    known = {i: np.floor(np.array(v, dtype=np.float32).astype(float) * 256) for i, v in rows if i < 900 or i == 903}
    expected = {}
    for q in range(0, 700, 50):
        best = sorted((-int(v @ known[q]), i) for i, v in known.items() if i != q)[:5]
        expected |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(best)}
    assert got == expected


def test_search_skips_regions_that_cannot_win(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(8, 4)) * 20
    vectors = np.round(centres[np.arange(2400) % 8] + rng.normal(size=(2400, 4)))
    vectors[::3] = vectors[0]  # a third of all rows are copies
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    places = search.Regions.fitted(vectors[:500], 8)
    assert np.bincount(places.of(vectors), minlength=8).max() < 1400 and len(set(places.of(vectors))) > 4
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in search.top_k(frame, F.col("vec_id") % 100 == 0, shard_rows=100, query_rows=10).collect()}
    expected = {}
    for q in range(0, 2400, 100):
        scores = vectors @ vectors[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:5]
        expected |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(best)}
    assert got == expected
    # Boxes in opposite corners: the query's own region holds all that it can find.
    low, high = np.array([[-9.0, -9.0], [4.0, 4.0]]), np.array([[-5.0, -5.0], [8.0, 8.0]])
    assert search.promising(np.array([[1.0, 2.0], [1.0, 2.0]]), np.array([15.0, -np.inf]), low, high).tolist() == [[False, True], [True, True]]


def test_stored_trees_find_the_best_vectors():
    rng = np.random.default_rng(8)
    vectors = np.floor(rng.normal(size=(3000, 3)) * 9)
    vectors[1000:1400] = vectors[0]  # more copies than a leaf holds
    built = search.KdTree.built(np.arange(3000), vectors, leaf=50)
    tree = search.KdTree.restored(built.stored(), 3)
    assert len(tree.nodes) > 50 and sorted(tree.ids) == list(range(3000))
    for i, ids, scores in tree.search(np.arange(40), vectors[:40], 5, np.full(40, -np.inf)):
        expected = sorted((-(vectors[j] @ vectors[i]), j) for j in range(3000) if j != i)[:5]
        assert sorted(zip(-scores, ids)) == expected


def test_archives_return_every_page(spark, tmp_path):
    long = "<p>é漢</p>\r\n\r\nWARC/1.1\r\n" * 4000
    pages = {1: "<p>a</p>", 2: "<p>a</p>", 3: None, 4: "", 5: long, 6: long, 7: "<b>"}
    frame = spark.createDataFrame([(i, None if i == 7 else f"http://x.example/{i} y", h) for i, h in pages.items()], "page_id long, url string, html string")
    warc.write_archives(frame, str(tmp_path / "a"), segment_bytes=5000, chunk_bytes=700)
    read = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert sorted(read) == [f"<urn:page:{i}>" for i in pages]
    for page, origin in ((1, 2), (3, 4), (5, 6)):
        assert read[f"<urn:page:{page}>"].refers_to == f"<urn:page:{origin}>"
        assert bytes(read[f"<urn:page:{origin}>"].payload) == (pages[origin] or "").encode()
    with pytest.raises(ValueError):
        warc.dechunked(b"5\r\nabc")


def _foreign_archive(n: int) -> bytes:
    """Records as crawlers write them, each a gzip member of its own.  The page is made up for the test."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>page</p>"
    head = "WARC/1.0\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:uuid:{}>\r\nWARC-Target-URI:\r\n http://a.example/\r\nContent-Length: {}\r\n\r\n"
    kinds = ["warcinfo", *["response"] * n]
    return b"".join(gzip.compress(head.format(kind, i, len(http)).encode() + http + b"\r\n\r\n") for i, kind in enumerate(kinds))


def test_archives_of_crawlers_are_read_in_linear_time(spark, tmp_path):
    (tmp_path / "crawl-0001.warc.gz").write_bytes(_foreign_archive(3))
    (tmp_path / "crawl-0002.warc").write_bytes(gzip.decompress(_foreign_archive(2)))
    (tmp_path / "crawl-0003.warc").write_bytes(b"")
    found = sorted((r["record_id"], r["uri"], bytes(r["payload"])) for r in warc.read_archives(spark, str(tmp_path)).collect())
    assert found == sorted((f"<urn:uuid:{i}>", "http://a.example/", b"<p>page</p>") for n in (3, 2) for i in range(1, n + 1))
    seconds = []
    for n in (2_000, 16_000):
        data, started = _foreign_archive(n), time.process_time()
        assert sum(1 for _ in warc.parsed(data)) == n + 1
        seconds.append(time.process_time() - started)
    assert seconds[1] < 24 * seconds[0] + 0.1  # eight times the records
    with pytest.raises(ValueError, match="cut off"):
        list(warc.parsed(gzip.decompress(_foreign_archive(1))[:-20]))


def test_search_takes_empty_and_short_vectors(spark):
    rows = [(0, [1.0, 1.0]), (1, [2.0]), (2, []), (3, [-1.0, 0.5, 9.0]), (4, None), (5, [1.0, None])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = search.top_k(search.scaled(frame, scale=2), F.col("vec_id") % 2 == 0, k=2).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 8), (0, 2, 2, 0), (2, 1, 0, 0), (2, 2, 1, 0)]


def test_templates_go_and_articles_stay(spark):
    body = lambda i: f"<div><i>Same bar</i> here</div><div class='x'><p>Text {i} &amp; more<br>line</p></div><div class='comments'>me {i}</div><script>'</p>'</script>"
    rows = [(i, "http://h.example/a", body(i)) for i in range(9)]
    rows += [(20, None, None), (21, "http://h.example/", ""), (22, "http://g.example", "<article><h1>T</h1><p>one <b>two</b><p>th&eacute;re</article><footer>f</footer>"),
             (23, "x", "<div>" * 3000 + "deep"), (24, "x", "<p>cut off <a hre")]
    got = {r.page_id: r.text for r in extract.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Text {i} & more line" for i in range(9)} | {20: "", 21: "", 22: "T one two thére", 23: "deep", 24: "cut off"}


@pytest.mark.parametrize("html", [
    "<div class='site-content has-sidebar'><article>Text</article><div class='sidebar'>bar</div></div>",
    "<div id='page' class='right-sidebar'><article>Text</article><div id='comments'><article>a longer comment</article></div></div>",
    "<div class='right-sidebar'><p>Text</p></div><div class='sidebar'>bar</div>",
    "<div class='search'><main><div class='banner'><article>Text</article></div></main></div>",
])
def test_layout_wrappers_keep_their_article(html):
    assert extract.text_of(extract.Page(html), set()) == "Text"


def test_templates_of_a_section_go_on_large_hosts(spark):
    rows = [(i, "http://h.example/a", f"<p>Text {i}</p>" + "<div>Section bar</div>" * (i < 6)) for i in range(100)]
    got = {r.page_id: r.text for r in extract.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Text {i}" for i in range(100)}


def test_fingerprints_add_up(spark, texts):
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    lanes = {r.doc_id: r.lanes for r in fingerprints.with_fingerprints(frame([(1, "a b\nc d e"), (2, "c d e\na b"), (3, "a b"), (4, "c d e"), (5, None), (6, "")])).collect()}
    assert lanes[1] == lanes[2] != lanes[3] and lanes[5] == lanes[6]
    both = frame([(0, "")]).select(fingerprints.added(F.lit(lanes[3]), F.lit(lanes[4])).alias("sum"), fingerprints.removed(F.lit(lanes[1]), F.lit(lanes[3])).alias("rest")).first()
    assert both["sum"] == lanes[1] and both["rest"] == lanes[4]


def test_half_kept_texts_stand_apart_from_unrelated_ones(spark):
    texts = [_words(7000 + i, 60) for i in range(300)]
    rows = [(i, " ".join(w)) for i, w in enumerate(texts)] + [(1000 + i, " ".join(w[:30] + _words(9000 + i, 30))) for i, w in enumerate(texts)]
    lanes = {r.doc_id: r.lanes for r in fingerprints.with_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    pairs = spark.createDataFrame([(lanes[i], lanes[1000 + i], lanes[(i + 1) % 300]) for i in range(300)], "own array<long>, edited array<long>, other array<long>")
    near = pairs.select(fingerprints.likeness(F.col("own"), F.col("edited")).alias("edited"), fingerprints.likeness(F.col("own"), F.col("other")).alias("other")).collect()
    assert sum(r.edited < 0.3 for r in near) <= 6 and sum(r.other >= 0.3 for r in near) <= 1


@pytest.mark.parametrize("ids, most_knots, largest", [
    ([*range(0, 3000, 3), 1 << 60, -5], 10_000, 150), ([*range(0, 3000, 3)], 3, 150), ([-(1 << 63), 4, 5, (1 << 63) - 1], 2, 2)])
def test_next_documents_come_from_even_ranges(spark, ids, most_knots, largest):
    rows = followed(spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string"), max(1, len(ids) // 10), most_knots).collect()
    order = sorted(ids)
    assert {r.doc_id: (r.next_id, r.next_text) for r in rows} == {i: (j, f"t{j}") for i, j in zip(order, order[1:] + order[:1])}
    ranges = [r.range for r in sorted(rows, key=lambda r: r.doc_id)]
    assert ranges == sorted(ranges) and max(Counter(ranges).values()) <= largest


def test_mixing_moves_shares_to_targets(spark):
    rows = [(i, "w " * 20, "big" if i % 10 else "small", "en" if i % 3 else None) for i in range(6000)] + [(9001, None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    target = spark.createDataFrame([("big", 0.5), ("small", 0.5)], "source string, share double")
    kept = mixing.mixed(frame, keep=0.15, targets={"source": target})
    counts = {r.source: r["count"] for r in kept.groupBy("source").count().collect()}
    assert abs(counts["big"] - 450) < 90 and abs(counts["small"] - 450) < 90
    assert mixing.mixed(frame.limit(0)).count() == 0


def test_default_mix_meets_all_shares(spark):
    # The address is made up for the test.
    rows = [(i, "w " * 19 + ("me@site.example" if i % 40 == 0 else "w"), "abc"[(i % 7 == 0) + (i % 63 == 0)], "en" if i % 11 else "de") for i in range(20_000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    kept = mixing.mixed(frame).select("source", "lang", "topic").collect()
    assert abs(len(kept) / 14_000 - 1) < 0.03
    for at, labels in enumerate(([r[2] for r in rows], [r[3] for r in rows], ["prose" if r[0] % 40 else "contact" for r in rows])):
        target = {name: n**0.7 for name, n in Counter(labels).items()}
        got = Counter(r[at] for r in kept)
        assert all(abs(got[name] / len(kept) - share / sum(target.values())) < 0.01 for name, share in target.items())


def test_a_rare_document_is_repeated_within_the_limit_and_missed_targets_are_reported(spark):
    rows = [(i, "w " * 20, "big", "en", "news", "clash") for i in range(5000)] + [(9001, "w " * 20, "rare", "xx", "odd", "clash")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string, rate string")
    kept = mixing.mixed(frame, max_repeats=3)
    assert kept.where("doc_id = 9001").count() == 3 and set(frame.columns) <= set(kept.columns)
    gaps = {(r["label"], r["value"]): (r["target"], r["reached"]) for r in mixing.target_gaps(mixing.rates(frame, max_repeats=3), mixing.BY).collect()}
    assert np.isclose(gaps["source", "rare"][0], 1 / (1 + 5000**0.7)) and gaps["source", "rare"][1] < gaps["source", "rare"][0] / 2


def test_calibrated_weights_equal_a_plain_fit(spark):
    tokens = np.array([[900, 50], [300, 200], [10, 400]], dtype=float)
    cells = spark.createDataFrame([(f"s{i}", f"l{j}", int(tokens[i, j])) for i in range(3) for j in range(2)], "source string, lang string, tokens long")
    weights = 0.5 * tokens
    shares = [tokens.sum(axis=1 - axis) ** 0.7 for axis in (0, 1)]
    for _ in range(200):
        for axis, share in enumerate(shares):
            scale = 0.5 * tokens.sum() * share / share.sum() / weights.sum(axis=1 - axis)
            weights *= scale[:, None] if axis == 0 else scale
    found = {(r["source"], r["lang"]): r["weight"] for r in mixing.calibrated(cells, ("source", "lang"), 0.7, 0.5, 100.0, tolerance=1e-6).collect()}
    assert np.allclose([[found[f"s{i}", f"l{j}"] for j in range(2)] for i in range(3)], weights, rtol=1e-3)


def test_training_starts_as_many_jobs_for_many_partitions(spark):
    rows = spark.createDataFrame([(i, "good words" if i % 2 else "bad words") for i in range(200)], "doc_id long, text string")
    labels = rows.selectExpr("doc_id", "cast(doc_id % 2 as int) AS quality")
    started = []
    for partitions in (4, 40):
        group = f"training-{partitions}"
        spark.sparkContext.setJobGroup(group, group)
        classify.quality_model(rows.repartition(partitions), labels)
        started.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert started[0] == started[1]


def test_classifier_knows_held_out_texts_and_misspellings():
    # Made-up insults stand for abuse.
    rng = random.Random(5)
    bad, texts, labels = ["zzorkhead", "blurgface", "quibnose"], [], []
    for i in range(600):
        words = _words(1000 + i, 40)
        if i % 3 == 0:
            words[rng.randrange(40)] = rng.choice(bad)
            words[rng.randrange(40)] = rng.choice(bad)
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    model = train(texts[:450], labels[:450], Features(collapse=True))
    scores = score(model, texts[450:])
    assert np.mean((scores > 0.5) == np.array(labels[450:])) > 0.95
    clean = " ".join(_words(5000, 40))
    assert score(model, [clean + " zzorkheads blurgfaces"])[0] > score(model, [clean])[0]
    assert np.isfinite(score(model, [None, "", " ", "x" * 300_000])).all()


def test_scores_replace_a_clashing_column_and_survive_empty_tables(spark, docs):
    empty = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = classify.quality_model(docs, empty)
    rows = classify.with_scores(docs, model, "score").collect()
    assert len(rows) == docs.count() and all(r.score == 0.5 for r in rows)
    nothing = docs.limit(0)
    assert simhash.near_duplicates(nothing).count() == repeats.without_repeats(nothing).count() == classify.with_scores(nothing, model).count() == 0


def test_digest_matches_hashlib():
    assert warc.digest_of(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" and hashlib.sha1(b"").hexdigest().startswith("da39")
