"""Sampling documents so that sources, languages and topics reach target shares of all tokens."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import settled

#: Topics by what a text holds, first match first; texts that match none are prose.
TOPICS = {
    "licence": r"(?i)\b(licen[cs]ed? under|all rights reserved|copyright)\b",
    "contact": r"[\w.+-]+@[\w-]+\.\w",
    "table": r" \| \S+ \| ",
}


def topic_of(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    """Name of the first pattern that the whole text matches, else 'prose'."""
    found = F.lit("prose")
    for name, pattern in reversed(topics.items()):
        found = F.when(text.rlike(pattern), name).otherwise(found)
    return found


def calibrated(cells: DataFrame, by: tuple[str, ...], temper: float, keep: float, max_repeats: float,
               targets: Mapping[str, DataFrame] | None = None, rounds: int = 8, tolerance: float = 1e-3, most: int = 10) -> DataFrame:
    """``cells`` (one row per combination of ``by``, with its ``tokens``) with ``weight``, the tokens to sample from each, and ``to_<label>``, the target shares.

    Iterative proportional fitting: each round scales the weights along every
    label column in turn so that they add up to that column's target shares of
    ``keep`` times all tokens.  A cell may give more tokens than it has, by repeating
    its documents, but at most ``max_repeats`` times as many; what it can't give,
    others make up for.  Fitting goes on in turns of ``rounds`` until every share is
    within ``tolerance`` of its target or a turn brings nothing, as where the limit
    rules a target out (see ``target_gaps``), ``most`` turns at most.  Target shares come
    from ``targets[column]`` (columns ``column`` and ``share``; labels without
    one get 0) or else are the present shares to the power ``temper``, which
    lifts small labels.
    """
    everything = Window.partitionBy(F.lit(0))
    # Cells are counts per label combination, not documents: one partition holds them and no window shuffles.
    fitted = cells.coalesce(1).withColumn("budget", keep * F.sum("tokens").over(everything))
    for name in by:
        given = (targets or {}).get(name)
        if given is None:
            label = Window.partitionBy(name)
            share = F.pow(F.sum("tokens").over(label), F.lit(temper))
            fitted = fitted.withColumn("share", share).withColumn("first", F.row_number().over(label.orderBy(*by)) == 1)
            fitted = fitted.withColumn(f"to_{name}", F.col("share") / F.sum(F.when(F.col("first"), F.col("share"))).over(everything)).drop("share", "first")
        else:
            given = given.select(F.col(name).alias("label"), F.col("share").alias(f"to_{name}"))
            fitted = fitted.join(given, F.col(name).eqNullSafe(F.col("label")), "left").drop("label").fillna(0.0, [f"to_{name}"])
    fitted, before = settled(fitted.withColumn("weight", F.col("tokens") * keep)), None
    for _ in range(most):
        fitted = fitted.coalesce(1)
        for _ in range(rounds):
            for name in by:
                total = F.sum("weight").over(Window.partitionBy(name))
                scaled = F.when(total > 0, F.col("weight") * F.col("budget") * F.col(f"to_{name}") / total).otherwise(0.0)
                fitted = fitted.withColumn("weight", F.least(scaled, max_repeats * F.col("tokens")))
        fitted = settled(fitted)
        gap = target_gaps(fitted, by).agg(F.max(F.abs(F.col("reached") - F.col("target")))).first()[0] or 0.0
        if gap < tolerance or before is not None and gap > 0.99 * before:
            break
        before = gap
    return fitted.select(*by, "tokens", "weight", *[f"to_{name}" for name in by])


def target_gaps(fitted: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """``label``, ``value``, ``target`` and ``reached`` share of the sample, for each value of each label column of ``calibrated`` cells."""
    listed = F.explode(F.array(*[F.struct(F.lit(name).alias("label"), F.col(name).cast("string").alias("value"), F.col(f"to_{name}").alias("target")) for name in by])).alias("l")
    shares = fitted.select(listed, "weight").groupBy("l.label", "l.value").agg(F.max("l.target").alias("target"), F.sum("weight").alias("weight"))
    return shares.select("label", "value", "target", F.try_divide("weight", F.sum("weight").over(Window.partitionBy("label"))).alias("reached"))


BY = ("source", "lang", "topic")
#: Tables of rates with at most so many rows are sent to every task; each row is three labels and two numbers.
_FEW = 100_000


def _labelled(docs: DataFrame) -> DataFrame:
    """Each document as ``row``, with its labels and ``n_tokens``."""
    text = F.coalesce("text", F.lit(""))
    topic = F.col("topic").cast("string") if "topic" in docs.columns else topic_of(text)
    return docs.select(F.struct("*").alias("row"), "source", "lang", topic.alias("topic"), F.greatest(F.lit(1), F.regexp_count(text, F.lit(r"\S+"))).cast("long").alias("n_tokens"))


def rates(docs: DataFrame, temper: float = 0.7, keep: float = 0.7, max_repeats: float = 3.0, targets: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Calibrated cells of ``docs``; give them to ``target_gaps`` to see which target shares can't be met."""
    return calibrated(_labelled(docs).groupBy(*BY).agg(F.sum("n_tokens").alias("tokens")), BY, temper, keep, max_repeats, targets)


def mixed(docs: DataFrame, temper: float = 0.7, keep: float = 0.7, max_repeats: float = 3.0, seed: int = 17,
          targets: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """A sample of ``docs`` whose tokens meet target shares per ``source``, ``lang`` and ``topic``.

    Each document is taken at its cell's calibrated rate, decided by a
    hash of its ``doc_id`` (of its text if that is null), so runs agree and copies of a row stay together.
    At a rate above 1 it is repeated: a rate of 2.3 gives two rows or, for three in ten documents, three.
    No document comes more than ``max_repeats`` times (rounded up), however rare its labels.
    A ``topic`` column is used as it is; without one, ``topic_of`` the text.
    Adds ``topic``, ``n_tokens`` (words), ``probability`` (of being taken at all) and ``weight``
    (1 / rate), replacing columns of these names.  Null labels are a
    label of their own; a text without words counts one token.  See ``calibrated``
    for the targets, ``temper`` and ``keep``.
    """
    labelled = _labelled(docs)
    found = rates(docs, temper, keep, max_repeats, targets).select(*[F.col(name).alias(f"its_{name}") for name in BY], (F.col("weight") / F.col("tokens")).alias("rate"))
    # Few rates go to the documents, so that no text is shuffled.
    found = F.broadcast(found) if found.count() <= _FEW else found
    match = F.lit(True)
    for name in BY:
        match &= F.col(name).eqNullSafe(F.col(f"its_{name}"))
    doc_id = F.col("row").getField("doc_id")
    chosen = F.xxhash64(F.lit(seed), doc_id, F.when(doc_id.isNull(), F.col("row").getField("text")))
    draw = F.pmod(chosen, F.lit(1 << 53)) / float(1 << 53)
    copies = (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in ("topic", "n_tokens", "probability", "weight")]
    taken = labelled.join(found, match).withColumn("copies", copies).where("copies > 0").withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return taken.select(*kept, "topic", "n_tokens", F.least(F.lit(1.0), F.col("rate")).alias("probability"), (1 / F.col("rate")).alias("weight"))
