"""Hot keys: one key or value holding a third of all rows gives the same results.

The inputs are generated for the tests; expected values come from pandas.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators.latest import latest_per_key
from tidemark.operators.reports import orphan_orders, top_customers

N = 9000


def _history(spark):
    """A third of the rows are versions of order 0; the rest are two versions of other orders."""
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    ids = spark.range(N).select(
        F.when(F.col("id") < N // 3, F.lit(0)).otherwise(F.col("id") % 2000 + 1).alias("order_id"),
        F.col("id").alias("seq"),
    )
    return ids.select(
        "order_id",
        F.col("seq").cast("string").alias("status"),
        (F.lit(base).cast("timestamp") + F.make_interval(secs=F.col("seq").cast("decimal(18,6)"))).alias("ingestion_timestamp"),
        F.lit("r").alias("run_id"),
        F.lit(2026).alias("year"), F.lit(1).alias("month"), F.lit(1).alias("day"),
    ).repartition(6)


def test_latest_with_a_key_holding_a_third_of_rows(spark):
    history = _history(spark)
    got = {r["order_id"]: r["status"] for r in latest_per_key(history, "order_id").collect()}
    pdf = history.toPandas()
    want = pdf.sort_values("ingestion_timestamp").groupby("order_id").tail(1)
    assert got == dict(zip(want["order_id"], want["status"]))


def _orders(spark):
    """Customer 7 places a third of the orders; a third of customers spend exactly 10.00."""
    return spark.range(N).select(
        F.col("id").alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 1500 + 100).alias("customer_id"),
        F.lit(1).alias("product_id"),
        F.when(F.col("id") % 3 == 1, F.lit(10)).otherwise(F.col("id") % 50).cast("decimal(12,2)").alias("total_amount"),
        F.lit("completed").alias("status"),
    ).repartition(5)


def test_top_customers_with_a_hot_customer_and_tied_spend(spark):
    orders = _orders(spark)
    customers = spark.range(1, 2000).select(
        F.col("id").alias("customer_id"), F.lit("A").alias("first_name"), F.lit("B").alias("last_name"), F.lit("PL").alias("country")
    )
    got = {r["customer_id"]: (r["total_spent"], r["order_count"], r["rank"]) for r in top_customers(orders, customers, 4).collect()}
    pdf = orders.toPandas()
    spend = pdf.groupby("customer_id").agg(total=("total_amount", "sum"), n=("order_id", "count"))
    spend = spend[spend.index.isin(range(1, 2000))]
    spend["rank"] = spend["total"].rank(method="dense", ascending=False).astype(int)
    assert got == {k: (row["total"], row["n"], row["rank"]) for k, row in spend.iterrows()}


def test_orphans_with_a_hot_customer(spark):
    orders = _orders(spark)
    products = spark.createDataFrame([(1,)], "product_id bigint")
    customers = spark.range(100, 1600).select(F.col("id").alias("customer_id"))
    got = {r["order_id"] for r in orphan_orders(orders, products, customers).collect()}
    pdf = orders.toPandas()
    assert got == set(pdf[pdf["customer_id"] == 7]["order_id"])
