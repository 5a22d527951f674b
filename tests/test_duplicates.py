"""Accounts of one person: cleaning, odd names, and an all-pairs check.  All people are invented for the tests."""

from __future__ import annotations

import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from tidemark.operators import duplicates
from tidemark.operators.duplicates import compared_names, letters_only, mailbox, rare_parts, same_person

ACCOUNTS = "customer_id long, first_name string, last_name string, email string, country string"


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _plain(text: str | None) -> str:
    return "".join(c for c in unicodedata.normalize("NFKD", text or "").lower() if c.isalnum())


def expected_groups(rows) -> list[tuple]:
    """Every pair compared, then links followed by repeated relabelling."""
    known = []
    for key, first, last, email, country in rows:
        if _plain(first) and _plain(last):
            address = re.sub(r"^([^+]*)\+[^@]*(?=@)", r"\1", (email or "").strip().lower())
            known.append((key, _plain(first) + _plain(last), address, _plain(country)))
    links = [(a[0], b[0]) for i, a in enumerate(known) for b in known[:i]
             if (a[2] and a[2] == b[2] or a[3] and a[3] == b[3]) and 10 * abs(len(a[1]) - len(b[1])) <= max(len(a[1]), len(b[1])) and 10 * _distance(a[1], b[1]) <= max(len(a[1]), len(b[1]))]
    person = {key: key for link in links for key in link}
    for _ in person:
        before = dict(person)
        for a, b in links:
            person[a] = person[b] = max(person[a], person[b])
        if person == before:
            break
    members = list(person.values())
    return sorted((key, top, members.count(top)) for key, top in person.items())


def _found(spark, rows):
    return sorted(map(tuple, same_person(spark.createDataFrame(rows, ACCOUNTS)).collect()))


def test_names_and_emails_are_cleaned(spark):
    row = spark.createDataFrame([(1, " Zoë-Ann ", "ﬁ²Ł", " A.B+x+y@C.test+z@q\n", None)], ACCOUNTS).select(
        letters_only(F.col("first_name")), letters_only(F.col("last_name")), mailbox(F.col("email")), letters_only(F.col("country"))).first()
    assert tuple(row) == ("zoeann", "fi2ł", "a.b@c.test+z@q", None)


@pytest.mark.parametrize("crowd", [duplicates.CROWD, 1])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(duplicates, "CROWD", crowd)
    draw, rows = random.Random(3), []
    stems = ["".join(draw.choices("abcdeio", k=draw.randint(3, 12))) for _ in range(6)] + ["aaaaaaaaaaaa", "ab" * 30]
    for key in range(1, 301):
        names = [list(draw.choice(stems)) for _ in range(2)]
        for name in names:
            for _ in range(draw.choice([0, 0, 1, 2])):
                name[draw.randrange(len(name))] = draw.choice(["", "x", "É", "ab", " "])
        first, last = ("".join(name) for name in names)
        rows.append((key, draw.choice([first, first, first, None]), last, draw.choice([None, "", f"m{draw.randrange(60)}@x.test", f" M{draw.randrange(60)}+t@x.test"]), draw.choice(["Peru", "perú", "Chad", None, ""])))
    expected = expected_groups(rows)
    assert _found(spark, rows) == expected and len({e[1] for e in expected}) > 5


def test_a_chain_is_one_person_and_strangers_are_none(spark):
    rows = [(1, "Maria", "Fernandez", "m@x.test", "Peru"), (2, "Maria", "Fernandes", "m@x.test", None), (3, "Mario", "Fernandes", None, "Chad"), (4, "Mario", "Fernandes", "m@x.test", "Chad"),
            (5, "Maria", "Fernandez", "other@x.test", "Chile"), (6, None, "Fernandez", "m@x.test", "Peru"), (None, "Maria", "Fernandez", "m@x.test", "Peru")]
    assert _found(spark, rows) == [(1, 4, 4), (2, 4, 4), (3, 4, 4), (4, 4, 4)]
    assert _found(spark, rows[5:]) == []


def test_names_that_share_a_common_surname_meet_only_at_rare_parts(spark):
    names = spark.createDataFrame([(f"{a}{b}{c}{b}schmidtmann",) for a in "bcdfg" for b in "aeiou" for c in "klmnp"], "name string")
    parts = rare_parts(names)
    assert parts.groupBy("part").count().agg(F.max("count")).first()[0] <= 30
    assert parts.where("part like 'mid%' or part like 'sch%'").count() == 0


def test_more_names_in_a_country_bring_hardly_more_comparisons_of_each(spark):
    draw = random.Random(5)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    names = sorted({"".join(draw.choices(syllables, k=draw.randint(7, 10))) for _ in range(4000)})
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    groups = spark.createDataFrame([("land:peru", name, i) for i, name in enumerate(names)], "shared string, name string, first long")
    assert compared_names(groups).count() < len(names)
