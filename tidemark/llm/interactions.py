"""How filters overlap: what each one removes, in every order of applying them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import settled
from tidemark.session import work_dir

_SPACE = r"[\x20\x09-\x0D]+"


def measured(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``lang`` and what the text filters ask of each document, stored once.

    ``row`` is a new number for every row, so repeated documents stay apart.  A
    null text counts as empty, and an empty text has no words.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    worded = texts.withColumn("words", F.array_remove(F.split("text", _SPACE), ""))
    return settled(worded.select(
        "row", "doc_id", "lang", F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"), F.length("text").alias("n_chars"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("n_capitals"), F.col("text").rlike("[#$%&*|]").alias("has_symbols"), F.unhex(F.sha2("text", 256)).alias("digest")))


def text_filters(documents: DataFrame) -> dict[str, DataFrame]:
    """Rows of ``measured`` documents that fail each filter: short (A), repetitive (B), shouting (C), with symbols (D), copies (E).

    A copy has the text of a document with a smaller doc_id; a null doc_id is
    neither smaller nor larger than another.
    """
    failing = {
        "A": "n_words < 200",
        "B": "100 * n_distinct < 50 * n_words",
        "C": "100L * n_capitals > 3L * n_chars",
        "D": "has_symbols",
    }
    # Joined by text and id, so thousands of copies of one text spread over all tasks.
    first = documents.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    copies = documents.where("doc_id IS NOT NULL").join(first, ["digest", "doc_id"], "left_anti")
    return {name: documents.where(rule) for name, rule in failing.items()} | {"E": copies}


def filter_interactions(rows: DataFrame, failing: Mapping[str, DataFrame], losses: Sequence[str] = ()) -> DataFrame:
    """Counts per part, order of the filters and step.

    ``rows`` has a unique ``row``, its ``part`` (a string, not null) and boolean
    columns named in ``losses``.  ``failing`` holds, per filter, the ``row``
    numbers that fail it; each is stored as a table of its own.  Which filters
    came before a step decides its result, not their order, so k filters need
    2**k sets of earlier filters rather than k! orders; k is meant to be small.

    Columns: ``part``, ``filter_order`` (filter names joined), ``step`` from 1,
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter but
    were removed earlier), ``unique_fails`` (fail no other filter), ``<loss>_lost``
    per loss (removed by the step), ``shapley`` (removed by the step's filter,
    summed over all orders).  Without rows there is no part and no result.
    """
    spark, root = rows.sparkSession, work_dir(rows.sparkSession, "failing")
    bits = {name: 1 << i for i, name in enumerate(failing)}
    for name, ids in failing.items():
        ids.select("row").write.parquet(f"{root}/{name}")
    tables = [spark.read.parquet(f"{root}/{name}").select("row", F.lit(bit).alias("bit")) for name, bit in bits.items()]
    failures = reduce(DataFrame.unionByName, tables)
    every = F.sequence(F.lit(0), F.lit((1 << len(bits)) - 1))
    fails = failures.select(F.col("row").alias("failed"), F.col("bit").alias("by"))

    def among(applied: str) -> Column:
        """Whether a failure of the row is by a filter in the set ``applied``."""
        return (F.col("row") == F.col("failed")) & (F.col(applied).bitwiseAND(F.col("by")) != 0)

    # Dealt out and sorted by row before they are multiplied, so that the joins move no multiplied rows.
    placed = rows.select("row", "part", *losses).repartition("row").sortWithinPartitions("row")
    survivors = placed.select("row", "part", F.explode(every).alias("applied")).join(fails, among("applied"), "left_anti")
    met = placed.join(failures, "row").withColumn("earlier", F.explode(F.filter(every, lambda s: s.bitwiseAND(F.col("bit")) == 0)))
    removed, redundant = met.join(fails, among("earlier"), "left_anti"), met.join(fails, among("earlier"), "left_semi")

    keys = ["part", "bit", "earlier"]
    lost = [F.count_if(F.col(c)).alias(f"{c}_lost") for c in losses]
    steps = _steps(placed.select("part").distinct(), bits)
    found = (steps.join(survivors.groupBy("part", "applied").agg(F.count("*").alias("kept")), ["part", "applied"], "left")
             .join(removed.groupBy(*keys).agg(F.count("*").alias("removed"), *lost), keys, "left")
             .join(redundant.groupBy(*keys).agg(F.count("*").alias("redundant")), keys, "left")
             .fillna(0, ["kept", "removed", "redundant", *[f"{c}_lost" for c in losses]]))
    by_filter = Window.partitionBy("part", "bit")
    last = F.col("applied") == (1 << len(bits)) - 1
    return found.select("part", "filter_order", "step", "kept", "removed", "redundant", F.max(F.when(last, F.col("removed"))).over(by_filter).alias("unique_fails"),
                        *[f"{c}_lost" for c in losses], F.sum("removed").over(by_filter).alias("shapley"))


def _steps(parts: DataFrame, bits: Mapping[str, int]) -> DataFrame:
    """Every step of every order for each part: its filter's ``bit``, the set of filters ``earlier`` and, with it, ``applied``."""
    orders = F.array(*[F.struct(F.lit("".join(order)).alias("name"), F.array(*[F.lit(bits[f]) for f in order]).alias("bits")) for order in permutations(bits)])
    listed = parts.select("part", F.explode(orders).alias("o")).select("part", F.col("o.name").alias("filter_order"), F.col("o.bits").alias("bits"), F.posexplode("o.bits").alias("at", "bit"))
    earlier = F.aggregate(F.slice("bits", F.lit(1), F.col("at")), F.lit(0), lambda total, bit: total + bit)
    return listed.select("part", "filter_order", (F.col("at") + 1).alias("step"), "bit", earlier.alias("earlier"), (earlier + F.col("bit")).alias("applied"))
