"""The customer ranking as it stood after every run, in one distributed pass.

An order or customer row enters the current tables at the first run whose
instant reaches the row's own.  Each order then becomes +/- changes of its
customer's totals, summed with map-side combining, so a customer with a large
share of all orders costs one row per version.  Totals and names meet on one
timeline per customer (at most two rows per version), and only the result
itself is spread over all versions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import full_name
from tidemark.operators.latest import latest_per_key, require_columns
from tidemark.operators.ranking import positions
from tidemark.operators.reports import MONEY_SUM
from tidemark.session import checkpoint_root
from tidemark.tables import CUSTOMERS, ORDERS, RUN_COLUMN, TIMESTAMP_COLUMN, TableSpec


def numbered_runs(*histories: DataFrame) -> DataFrame:
    """Runs as versions 1, 2, ... by their last ingestion instant; version 0 precedes them all.

    One row per run: ``version``, ``run_id``, ``run_instant``.
    """
    spark = histories[0].sparkSession
    checkpoint_root(spark)
    stamps = reduce(DataFrame.unionByName, [h.select(RUN_COLUMN, TIMESTAMP_COLUMN) for h in histories])
    runs = stamps.dropna().groupBy(RUN_COLUMN).agg(F.max(TIMESTAMP_COLUMN).alias("run_instant"))
    number = F.row_number().over(Window.orderBy("run_instant", RUN_COLUMN))
    start = spark.createDataFrame([(0, None, None)], f"version int, {RUN_COLUMN} string, run_instant timestamp")
    return start.unionByName(runs.select(number.alias("version"), RUN_COLUMN, "run_instant")).checkpoint()


def _arrivals(history: DataFrame, spec: TableSpec, runs: DataFrame) -> DataFrame:
    """One row per key and version that brought a newer row of it, with that ``version``."""
    require_columns(history, [spec.key, TIMESTAMP_COLUMN], spec.history_name)
    # One row per extraction, not per history row.
    instants = history.select(F.col(TIMESTAMP_COLUMN).alias("__at")).distinct()
    marks = instants.withColumn("version", F.lit(None).cast("int")).withColumn("__row", F.lit(True)).unionByName(
        runs.where("version > 0").select(F.col("run_instant").alias("__at"), "version", F.lit(False).alias("__row")))
    reached = F.min("version").over(Window.orderBy(F.col("__at").desc_nulls_last()))
    lookup = marks.select("__at", "__row", F.when(F.col("__at").isNull(), 0).otherwise(reached).alias("version"))
    lookup = lookup.where("__row AND version IS NOT NULL").drop("__row")
    rows = history.join(F.broadcast(lookup), F.col(TIMESTAMP_COLUMN).eqNullSafe(F.col("__at"))).drop("__at")
    return latest_per_key(rows, [spec.key, "version"], spec.history_name)


def _spend(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Per customer and version that changed them: spend, orders and priced orders from then on."""
    by_order = Window.partitionBy(ORDERS.key).orderBy("version")
    new = F.struct("customer_id", "total_amount")
    seen = _arrivals(orders, ORDERS, runs).select("version", new.alias("new"), F.lag(new).over(by_order).alias("old"))
    moves = seen.where(~F.col("new").eqNullSafe(F.col("old"))).select("version", F.explode(F.array(
        F.struct(F.lit(1).cast("long").alias("n"), F.col("new").alias("o")),
        F.struct(F.lit(-1).cast("long").alias("n"), F.col("old").alias("o")))).alias("m")).where("m.o.customer_id IS NOT NULL")
    amount = F.col("m.o.total_amount")
    changes = moves.groupBy(F.col("m.o.customer_id").alias("customer_id"), "version").agg(
        F.sum(F.when(F.col("m.n") < 0, -amount).otherwise(amount)).alias("amount"),
        F.sum("m.n").alias("n"),
        F.sum(F.when(amount.isNotNull(), F.col("m.n")).otherwise(0)).alias("priced"))
    upto = Window.partitionBy("customer_id").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("customer_id", "version", F.struct(
        F.sum("amount").over(upto).cast(MONEY_SUM).alias("amount"),
        F.sum("n").over(upto).alias("n"),
        F.sum("priced").over(upto).alias("priced")).alias("spend"))


def top_customers_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers with orders, ranked by spend, after every run, with their rank one version before.

    Version 0 holds what was stored before the first stamped run.  Customers
    without a priced order have a null spend and rank last.
    """
    runs = numbered_runs(orders, customers)
    last = runs.agg(F.max("version")).first()[0]
    spend = _spend(orders, runs)
    names = _arrivals(customers, CUSTOMERS, runs).select(
        "customer_id", "version", F.struct(full_name("first_name", "last_name").alias("full_name"), "country").alias("who"))
    points = spend.withColumn("who", F.lit(None).cast(names.schema["who"].dataType)).unionByName(
        names.withColumn("spend", F.lit(None).cast(spend.schema["spend"].dataType)))
    by_customer = Window.partitionBy("customer_id").orderBy("version")
    upto = by_customer.rowsBetween(Window.unboundedPreceding, 0)
    states = points.groupBy("customer_id", "version").agg(F.max("spend").alias("spend"), F.max("who").alias("who")).select(
        "customer_id", "version",
        F.last("spend", ignorenulls=True).over(upto).alias("spend"),
        F.last("who", ignorenulls=True).over(upto).alias("who"),
        (F.coalesce(F.lead("version").over(by_customer), F.lit(last + 1)) - 1).alias("until"),
    ).where("spend.n > 0 AND who IS NOT NULL").checkpoint()
    listed = states.select(
        F.explode(F.sequence("version", "until")).alias("version"), "customer_id", "who.full_name", "who.country",
        F.when(F.col("spend.priced") > 0, F.col("spend.amount")).alias("total_spent"), F.col("spend.n").alias("order_count"))

    # Distinct spends are numbered over all versions at once; a version's first number makes them ranks.
    order = F.struct("version", F.col("total_spent").isNull(), -F.col("total_spent"))
    placed = positions(listed.select("version", "total_spent").distinct(), order, "position")
    firsts = placed.groupBy("version").agg(F.min("position").alias("first"))
    ranks = placed.join(F.broadcast(firsts), "version").select(
        F.col("version").alias("__version"), F.col("total_spent").alias("__spent"), (F.col("position") - F.col("first") + 1).cast("int").alias("rank"))
    ranked = listed.join(ranks, (F.col("version") == F.col("__version")) & F.col("total_spent").eqNullSafe(F.col("__spent")))
    before = F.lag(F.struct("version", "rank")).over(by_customer)
    return ranked.withColumn("before", before).join(F.broadcast(runs), "version").select(
        "version", RUN_COLUMN, "run_instant", "customer_id", "full_name", "country", "total_spent", "order_count", "rank",
        F.when(F.col("before.version") == F.col("version") - 1, F.col("before.rank")).alias("previous_rank"))
