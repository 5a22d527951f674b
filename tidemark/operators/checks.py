"""Checks of the current tables: orders unfit for reports, and differences from the source database."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.reports import missing_keys
from tidemark.tables import TIMESTAMP_COLUMN, TableSpec

STATUSES = ("completed", "pending", "cancelled", "refunded")
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Rows per task when snapshots are compared: it bounds the distinct values that a task holds in memory.
ROWS_PER_TASK = 250_000


def clean_status(status: Column) -> Column:
    """One spelling per status: without outer white space, in lower case, 'cancelled' with two l; null if unknown."""
    plain = F.translate(F.regexp_replace(status, r"^[ \t\r\n]+|[ \t\r\n]+$", ""), _UPPER, _UPPER.lower())
    spelled = F.when(plain == "canceled", "cancelled").otherwise(plain)
    return F.when(spelled.isin(*STATUSES), spelled)


def with_reasons(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """``orders`` with ``clean_status`` and ``reasons`` why reports would drop or miscount them, empty if none.

    Only the keys without a row in their table are joined to the orders. They are
    usually few enough to be broadcast, so that whole orders aren't shuffled by a
    customer who may have placed a large share of them.  ``orders`` is read three
    times: pass a stored table.
    """
    joined = orders
    for key, dimension in (("product_id", products), ("customer_id", customers)):
        joined = joined.join(missing_keys(orders, dimension, key, f"__no_{key}"), F.col(key).eqNullSafe(F.col(f"__{key}")), "left").drop(f"__{key}")
    cleaned = joined.withColumn("clean_status", clean_status(F.col("status")))
    faults = {"status": F.col("clean_status").isNull(), "amount": F.col("total_amount").isNull(), "product": F.col("__no_product_id"), "customer": F.col("__no_customer_id")}
    return cleaned.withColumn("reasons", F.array_compact(F.array(*[F.when(fault, reason) for reason, fault in faults.items()]))).drop("__no_product_id", "__no_customer_id")


def differences(source: DataFrame, current: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys whose source row and current row differ: missing here, deleted there, or changed in the named columns."""
    others = [c for c in spec.columns if c != spec.key]
    theirs = source.where(F.col(spec.key).isNotNull()).select(F.col(spec.key).alias("__theirs"), F.struct(*others).alias("s"))
    ours = current.where(F.col(spec.key).isNotNull()).select(F.col(spec.key).alias("__ours"), F.struct(*others).alias("h"), TIMESTAMP_COLUMN)
    both = theirs.join(ours, F.col("__theirs") == F.col("__ours"), "full")
    found = F.when(F.col("__ours").isNull(), "missing").when(F.col("__theirs").isNull(), "deleted").when(~F.col("s").eqNullSafe(F.col("h")), "changed")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"h.{c}")), c) for c in others]))
    return both.select(
        F.lit(spec.name).alias("table_name"), F.coalesce("__theirs", "__ours").alias("row_key"), found.alias("difference"),
        F.when(found == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"), TIMESTAMP_COLUMN).where("difference IS NOT NULL")


def newest_snapshot(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of the history's latest extraction, in the source table's columns."""
    newest = history.agg(F.max(TIMESTAMP_COLUMN)).first()[0]
    latest = history.where(F.col(TIMESTAMP_COLUMN).isNull() if newest is None else F.col(TIMESTAMP_COLUMN) == F.lit(newest))
    return latest.select(*spec.columns)


def column_drift(before: DataFrame, now: DataFrame, spec: TableSpec) -> DataFrame:
    """Per source column: rows, nulls, and distinct values that came or went between two snapshots.

    Equal rows of ``before`` count once.  Both snapshots are turned into (column,
    value) pairs, counted first within pieces of the rows, so that a common value
    costs one row per piece, and then over all.  The number of tasks grows with the
    snapshots, which keeps the memory of each the same.  Values are compared as stored.
    """
    tasks = {side: max(1, -(-rows.count() // ROWS_PER_TASK)) for side, rows in (("before", before), ("now", now))}

    def values(rows: DataFrame, side: str) -> DataFrame:
        # Several pieces per task even out the tasks. Equal rows share a piece.
        piece = F.pmod(F.xxhash64(*spec.columns), F.lit(8 * tasks[side])).alias("piece")
        dealt = rows.select(*spec.columns, piece).repartition(tasks[side], "piece")
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in spec.columns])
        counted = (dealt.distinct() if side == "before" else dealt).select("piece", F.explode(pairs).alias("p")).groupBy("piece", "p.column_name", "p.value").agg(F.count("*").alias("n"))
        return counted.select("column_name", "value", *[(F.col("n") if s == side else F.lit(0)).cast("long").alias(s) for s in ("before", "now")])

    # Every column has a result, also where both snapshots are empty.
    columns = before.sparkSession.createDataFrame([(c, None, 0, 0) for c in spec.columns], "column_name string, value string, before long, now long")
    counted = values(before, "before").unionByName(values(now, "now")).unionByName(columns).repartition(sum(tasks.values()), "column_name", "value")
    both = counted.groupBy("column_name", "value").agg(F.sum("before").alias("before"), F.sum("now").alias("now"))
    known, total = F.col("value").isNotNull(), lambda condition, c: F.sum(F.when(condition, F.col(c)).otherwise(0))
    return both.groupBy("column_name").agg(
        F.sum("before").alias("rows_before"), F.sum("now").alias("rows_now"), total(~known, "before").alias("nulls_before"), total(~known, "now").alias("nulls_now"),
        F.count_if(known & (F.col("before") == 0)).alias("new_values"), F.count_if(known & (F.col("now") == 0)).alias("lost_values")).select(F.lit(spec.name).alias("table_name"), "*")
