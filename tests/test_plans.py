"""Physical plans behind the scale claims."""

from __future__ import annotations

import glob
import tempfile

from pyspark.sql import functions as F

from builders import T1, T2, products_history
from tidemark.operators.checks import with_reasons
from tidemark.operators.reports import orphan_orders
from tidemark.plans.order_reports import attribute_periods
from tidemark.sources.versions import publish, version_path
from tidemark.tables import PRODUCTS


def test_partitioned_publish_writes_few_files_per_day(spark):
    root = tempfile.mkdtemp(prefix="tidemark-plans-") + "/t"
    df = spark.range(20000).select(
        "id", F.lit(2026).alias("year"), F.lit(12).alias("month"), (F.lit(14) + (F.col("id") % 100 == 0).cast("int")).alias("day")
    ).repartition(8)
    version, rows = publish(df, root, ("year", "month", "day"))
    assert rows == 20000
    big = glob.glob(f"{version_path(root, version)}/year=2026/month=12/day=14/*.parquet")
    small = glob.glob(f"{version_path(root, version)}/year=2026/month=12/day=15/*.parquet")
    assert 1 <= len(big) < 8 and len(small) < 8


def test_orphan_detection_broadcasts_the_missing_keys(spark):
    orders = spark.range(50000).select(
        F.col("id").alias("order_id"), (F.col("id") % 1000).alias("customer_id"), (F.col("id") % 50).alias("product_id"),
        F.lit("completed").alias("status"),
    )
    products = spark.range(0, 49).select(F.col("id").alias("product_id"))
    customers = spark.range(0, 999).select(F.col("id").alias("customer_id"))
    out = orphan_orders(orders, products, customers)
    # Product 49 is missing (1000 orders); customer 999 (50 orders, all with product 49) too.
    assert len(out.collect()) == 1000
    plan = out._jdf.queryExecution().executedPlan().toString()
    final = plan.split("Initial Plan")[0]
    assert "isFinalPlan=true" in final
    assert final.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in final


def test_orders_are_checked_without_a_shuffle_by_customer(spark):
    # Customer 0 has half of all orders; customer 999 and product 49 have no row.
    orders = spark.range(50000).select(
        F.col("id").alias("order_id"), F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000).alias("customer_id"), (F.col("id") % 50).alias("product_id"),
        F.lit(" Completed").alias("status"), F.lit(1).alias("total_amount"),
    )
    products = spark.range(0, 49).select(F.col("id").alias("product_id"))
    customers = spark.range(0, 999).select(F.col("id").alias("customer_id"))
    out = with_reasons(orders, products, customers)
    reasons = {tuple(r["reasons"]): r["n"] for r in out.groupBy("reasons").agg(F.count("*").alias("n")).collect()}
    assert reasons == {(): 49000, ("product",): 950, ("product", "customer"): 50}
    out.collect()
    final = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in final


def test_orders_are_compared_with_changes_not_snapshots(spark):
    history = products_history(spark, [
        (1, "a", None, None), (1, "a", T1, "r1"), (1, "b", T2, "r2"), (1, "b", T2, "r3"), (2, None, T1, "r1"), (2, None, T2, "r2"), (None, "c", T1, "r1")])
    rows = attribute_periods(history, PRODUCTS, ["category"]).collect()
    micros = int(T2.timestamp()) * 10**6
    assert sorted((r["__key"], r["category"], r["__first"], r["__until"]) for r in rows) == [(1, "a", True, micros), (1, "b", False, None), (2, None, True, None)]
