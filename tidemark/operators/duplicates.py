"""Customer accounts that belong to one person, despite other spellings of the name or another email."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.operators.components import components
from tidemark.session import checkpoint_root

#: One edit is allowed per so many characters of the longer name.
CHARS_PER_EDIT = 10
#: From so many names with an equal piece on, only those that share a rare part as well are compared.
CROWD = 500
_GRAM = 3
_OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


@F.pandas_udf(StringType())
def _decomposed(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFKD")


def letters_only(text: Column) -> Column:
    """Text without accents, case, white space and punctuation: letters and digits of its decomposed form (Unicode NFKD)."""
    return F.regexp_replace(F.lower(_decomposed(text)), r"[^\p{L}\p{Nd}]", "")


def mailbox(email: Column) -> Column:
    """An email address without outer white space, case and the ``+tag`` before its ``@``."""
    return F.regexp_replace(F.lower(F.regexp_replace(email, _OUTER_SPACE, "")), r"^([^+]*)\+[^@]*(?=@)", "$1")


def shared_contacts(accounts: DataFrame) -> DataFrame:
    """``customer_id``, ``name`` and ``shared``: one row per contact (mailbox or country) that an account can have in common with others."""
    cleaned = accounts.select("customer_id", letters_only(F.col("first_name")).alias("first"), letters_only(F.col("last_name")).alias("last"),
                              mailbox(F.col("email")).alias("mailbox"), letters_only(F.col("country")).alias("land")).where("customer_id IS NOT NULL AND first != '' AND last != ''")
    contacts = F.array_compact(F.array(*[F.when(F.col(c) != "", F.concat(F.lit(f"{c}:"), c)) for c in ("mailbox", "land")]))
    return cleaned.select("customer_id", F.concat("first", "last").alias("name"), F.explode(contacts).alias("shared"))


def rare_parts(names: DataFrame) -> DataFrame:
    """``name`` and ``part``: for each distinct name the rarest of its three-letter parts, enough of them to meet every similar name.

    An edit changes at most three parts.  A name of n characters differs from a
    similar one by at most n / 9 edits, so among its ``3 * (n / 9) + 1`` rarest
    parts at least one is among the rarest of the other.  Parts are numbered by
    occurrence, so names that repeat a part are covered as well.
    """
    size = F.length("name")
    grams = F.transform(F.sequence(F.lit(1), size - _GRAM + 1), lambda at: F.substring("name", at, F.lit(_GRAM)))
    numbered = F.transform("grams", lambda gram, i: F.concat(gram, F.size(F.filter(F.slice("grams", F.lit(1), i + 1), lambda g: g == gram)).cast("string")))
    parts = names.select("name").where(size >= CHARS_PER_EDIT - 1).distinct().withColumn("grams", grams).select("name", F.explode(numbered).alias("part"))
    ranked = parts.join(parts.groupBy("part").agg(F.count("*").alias("names")), "part").groupBy("name").agg(F.sort_array(F.collect_list(F.struct("names", "part"))).alias("parts"))
    enough = (_GRAM * F.floor(size / (CHARS_PER_EDIT - 1)) + 1).cast("int")
    return ranked.select("name", F.explode(F.slice("parts", F.lit(1), enough)).alias("p")).select("name", "p.part")


def name_pieces(names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``names`` with ``piece``, as the longer and as the shorter name of a pair: similar names have a piece in common.

    A longer name of n characters allows k = n / 10 edits and is cut into k + 1
    pieces.  Going from the left, take the first point at which there were fewer
    edits than pieces: the last piece is unchanged, with as many edits before it as
    pieces.  So the shorter name has it at most that far from its place, counted
    from the start, and at most as far as the remaining edits, counted from the end.
    """
    size, edits = F.length("name"), F.expr(f"longer div {CHARS_PER_EDIT}")
    pieces = lambda rows: rows.withColumn("edits", edits).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("edits").cast("int")))).withColumn(
        "start", F.expr("int(i * longer div (edits + 1))")).withColumn("chars", F.expr("int((i + 1) * longer div (edits + 1)) - start"))
    keyed = lambda rows, start: rows.withColumn("piece", F.xxhash64("longer", "i", F.substring("name", start + 1, F.col("chars")))).select(*names.columns, "piece")

    whole = pieces(names.where(size >= CHARS_PER_EDIT).withColumn("longer", size))
    lengths = F.sequence(F.greatest(size, F.lit(CHARS_PER_EDIT)), F.expr(f"int({CHARS_PER_EDIT} * length(name) div {CHARS_PER_EDIT - 1})"))
    partners = pieces(names.where(size >= CHARS_PER_EDIT - 1).withColumn("longer", F.explode(lengths)))
    moved = F.expr("sequence(int(greatest(-i, length(name) - longer - edits + i)), int(least(i, length(name) - longer + edits - i)))")
    shifted = partners.withColumn("moved", F.explode(moved)).withColumn("start", F.col("start") + F.col("moved")).where((F.col("start") >= 0) & (F.col("start") + F.col("chars") <= size))
    return keyed(whole, F.col("start")), keyed(shifted, F.col("start"))


def compared_names(groups: DataFrame) -> DataFrame:
    """Pairs of different names to compare, among them all similar ones: ``name``, ``first``, ``other_name`` and ``other``.

    ``groups`` has a row per contact (``shared``) and name.  Names meet if they share
    a contact and a piece.  Where very many do, as with a common surname, they must
    also share a rare part.
    """
    longer, shorter = name_pieces(groups)
    crowded = longer.groupBy("shared", "piece").count().where(F.col("count") > CROWD).select("shared", "piece", F.lit(True).alias("crowded")).checkpoint()
    longer, shorter = [side.join(crowded, ["shared", "piece"], "left") for side in (longer, shorter)]
    parts = rare_parts(longer.where("crowded").select("name").union(shorter.where("crowded").select("name"))).checkpoint()
    keys = ["shared", "piece", "part"]
    split = lambda side: side.where("crowded IS NULL").select("shared", "piece", F.lit("").alias("part"), "name", "first").unionByName(
        side.where("crowded").join(parts, "name").select(*keys, "name", "first"))
    others = split(shorter).withColumnsRenamed({"name": "other_name", "first": "other"})
    return split(longer).join(others, keys).where((F.length("name") > F.length("other_name")) | (F.col("name") < F.col("other_name"))).select("name", "first", "other_name", "other")


def same_person(accounts: DataFrame) -> DataFrame:
    """``customer_id``, ``person_id`` and ``account_count`` of every account that matches another.

    Two accounts match if they share a mailbox or a country and their cleaned
    names differ by at most one edit per ten characters of the longer one.
    ``person_id`` is the greatest customer_id that matches lead to.  Accounts
    without a first or last name match none.

    Accounts with equal name and contact are linked to one of them and compared
    once.  Different names meet only where they share a contact and a long piece
    (``compared_names``), so neither a country nor a common surname compares all its
    accounts with each other; edit distance then decides.
    """
    checkpoint_root(accounts.sparkSession)
    rows = shared_contacts(accounts).checkpoint()
    groups = rows.groupBy("shared", "name").agg(F.min("customer_id").alias("first")).checkpoint()
    equal = rows.join(groups, ["shared", "name"]).where("customer_id != first").select(F.col("customer_id").alias("a"), F.col("first").alias("b"))

    longest = F.greatest(F.length("name"), F.length("other_name"))
    similar = compared_names(groups).where(CHARS_PER_EDIT * F.levenshtein("name", "other_name") <= longest).select(F.col("first").alias("a"), F.col("other").alias("b"))

    # Groups take the smallest number they reach, so negated ids give the greatest.
    linked = components(equal.unionByName(similar).select((-F.col("a")).alias("a"), (-F.col("b")).alias("b")))
    sizes = linked.groupBy("root").agg(F.count("*").alias("account_count"))
    return linked.join(sizes, "root").select((-F.col("node")).alias("customer_id"), (-F.col("root")).alias("person_id"), "account_count")
