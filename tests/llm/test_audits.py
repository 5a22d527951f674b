"""Source divergence and filter interactions against SQL and plain Python, odd rows included."""

from __future__ import annotations

import random
from itertools import permutations
from pathlib import Path

import duckdb
import numpy as np
import pytest

import tidemark.llm
from tidemark.llm import divergence, interactions, queries
from tidemark.llm.terms import term_counts

SQL = Path(tidemark.llm.__file__).parent / "sql"
DOCS = "doc_id long, text string, lang string, source string"


def _expected(name: str, **tables) -> list[tuple]:
    con = duckdb.connect()
    for table, path in tables.items():
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute((SQL / f"{name}.sql").read_text()).fetchall()


@pytest.mark.parametrize("name", ["source_divergence", "filter_interactions"])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_query_equals_its_sql(spark, request, scale, name):
    folder = request.getfixturevalue(scale)
    got = getattr(queries, name)(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted(_expected(name, documents=f"{folder}/documents.parquet", labels=f"{folder}/labels.parquet"))


def test_counts_passed_on_early_add_up(spark):
    docs = spark.createDataFrame([(i, "a b b" if i % 2 else None, "x", None) for i in range(40)], DOCS)
    counts = term_counts(docs, ["lang", "source"], bytes.split, most=1).collect()
    total = {t: (sum(r["count"] for r in counts if r["term"] == t), sum(r["n_docs"] for r in counts if r["term"] == t)) for t in "ab"}
    assert total == {"a": (20, 20), "b": (40, 20)}
    assert {(r["lang"], r["source"]) for r in counts} == {("x", None)}


def test_skyband_keeps_terms_with_fewer_than_k_dominators():
    draw = random.Random(1)
    rows = [(draw.randint(1, 30), draw.randint(1, 30), place) for place in range(1500)]
    counts, totals, places = map(np.array, zip(*rows))
    beaten = [sum(a >= c and b <= t and q < p for a, b, q in rows) for c, t, p in rows]
    assert sorted(divergence.skyband(counts, totals, places, 7)) == [i for i, n in enumerate(beaten) if n < 7]


def test_blocks_of_terms_give_the_same_distances(spark, small, monkeypatch):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    whole = {tuple(r) for r in divergence.source_divergence(docs).collect()}
    monkeypatch.setattr(divergence, "_BLOCK_TERMS", 20)
    assert {tuple(r) for r in divergence.source_divergence(docs).collect()} == whole


def test_divergence_of_few_rare_and_missing_values(spark):
    rows = [(1, "Éa éa", "fr", "s"), (2, None, "fr", None), (2, None, "fr", None), (3, "solo", None, "s"), (None, "", "fr", "t")]
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("doc_id", "term")
    found = {tuple(r) for r in divergence.source_divergence(docs, min_docs=2).collect()}
    # No term occurs in two documents, so all distances are 0 and names decide.
    assert found == {("fr", "", "pair", "s", 0, 1), ("fr", "", "pair", "t", 0, 2), ("fr", "s", "pair", "", 0, 1), ("fr", "s", "pair", "t", 0, 2),
                     ("fr", "t", "pair", "", 0, 1), ("fr", "t", "pair", "s", 0, 2)}
    assert divergence.source_divergence(docs.limit(0)).collect() == []


def test_interactions_equal_applying_every_order_in_turn(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice("xy"), draw.random() < 0.5, draw.choice([True, False, None])) for i in range(60)]
    fails = {name: {i for i in range(60) if draw.random() < share} for name, share in (("P", 0.5), ("Q", 0.3), ("R", 0.0))}
    tables = {name: spark.createDataFrame([(i,) for i in ids], "row long") for name, ids in fails.items()}
    got = interactions.filter_interactions(spark.createDataFrame(rows, "row long, part string, good boolean, toxic boolean"), tables, ["good", "toxic"])

    expected, removals = [], {}
    for part in "xy":
        for order in permutations("PQR"):
            left = {r for r in rows if r[1] == part}
            for step, name in enumerate(order, 1):
                gone = {r for r in left if r[0] in fails[name]}
                failing = {r[0] for r in rows if r[1] == part} & fails[name]
                alone = failing.difference(*(ids for other, ids in fails.items() if other != name))
                left -= gone
                removals[part, name] = removals.get((part, name), 0) + len(gone)
                expected.append((part, "".join(order), step, len(left), len(gone), len(failing) - len(gone), len(alone), sum(r[2] for r in gone), sum(r[3] is True for r in gone)))
    expected = [(*row, removals[row[0], row[1][row[2] - 1]]) for row in expected]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_copies_need_a_smaller_id_and_odd_rows_have_a_result(spark):
    rows = [(5, "same", "x", None), (3, "same", "x", None), (3, "same", "x", None), (None, "same", "x", None), (9, None, "x", None), (8, "", None, None)]
    documents = interactions.measured(spark.createDataFrame(rows, DOCS).withColumnRenamed("source", "row"))
    failing = interactions.text_filters(documents)
    assert sorted(r["doc_id"] for r in failing["E"].collect()) == [5, 9]
    assert failing["A"].count() == 6 and failing["B"].count() == failing["C"].count() == failing["D"].count() == 0
    none = documents.select("row", "lang").toDF("row", "part").limit(0)
    assert interactions.filter_interactions(none, failing).collect() == []
