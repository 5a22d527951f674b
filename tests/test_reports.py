"""The three business reports and the orphan listing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from builders import ORDER_SOURCE, money
from tidemark.operators.reports import orders_summary_by_status, orphan_orders, revenue_by_category, top_customers


def _inputs(spark):
    # Invented rows covering refunds, NULL category, unknown product and customer, NULL status.
    customers = spark.createDataFrame(
        [(1, "Ada", "Lee", "PL"), (2, "Bo", None, "DE"), (3, "Cy", "Ng", "US"), (4, "Di", "Oz", "US")],
        "customer_id bigint, first_name string, last_name string, country string",
    )
    products = spark.createDataFrame([(10, "Books"), (11, None), (12, "Home")], "product_id bigint, category string")
    orders = spark.createDataFrame(
        [
            (100, 1, 10, 1, money(10), "completed", None),
            (101, 1, 10, 1, money(20), "refunded", None),
            (102, 2, 11, 1, money(30), "completed", None),
            (103, 3, 10, 1, None, "completed", None),
            (104, 3, 99, 1, money(5), "completed", None),
            (105, 9, 12, 1, money(70), "pending", None),
            (106, 3, 12, 1, money(1), None, None),
        ],
        ORDER_SOURCE,
    )
    return orders, products, customers


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_revenue_by_category(spark):
    orders, products, _ = _inputs(spark)
    out = revenue_by_category(orders, products)
    assert [f.dataType.simpleString() for f in out.schema] == ["string", "decimal(22,2)", "bigint", "decimal(16,6)"]
    assert _rows(out) == sorted(
        [("Books", money(10), 2, Decimal("10.000000")), (None, money(30), 1, Decimal("30.000000"))], key=repr
    )


def test_revenue_excludes_other_spellings_of_completed(spark):
    orders, products, _ = _inputs(spark)
    odd = orders.withColumn("status", F.when(F.col("order_id") == 100, " completed").otherwise(F.col("status")))
    assert ("Books", money(None), 1, None) in _rows(revenue_by_category(odd, products))


def test_orders_summary_by_status(spark):
    orders, _, _ = _inputs(spark)
    out = orders_summary_by_status(orders)
    assert _rows(out) == sorted(
        [("completed", 4, money(45), 57.14), ("pending", 1, money(70), 14.29),
         ("refunded", 1, money(20), 14.29), (None, 1, money(1), 14.29)],
        key=repr,
    )


def test_top_customers(spark):
    orders, _, customers = _inputs(spark)
    out = top_customers(orders, customers)
    assert [f.name for f in out.schema] == ["customer_id", "full_name", "country", "total_spent", "order_count", "rank"]
    assert _rows(out) == sorted(
        [(1, "Ada Lee", "PL", money(30), 2, 1), (2, None, "DE", money(30), 1, 1), (3, "Cy Ng", "US", money(6), 3, 2)],
        key=repr,
    )


def test_null_spend_ranks_last(spark):
    orders, _, customers = _inputs(spark)
    extra = spark.createDataFrame([(107, 4, 10, 1, None, "pending", None)], ORDER_SOURCE)
    ranks = {r["customer_id"]: r["rank"] for r in top_customers(orders.unionByName(extra), customers).collect()}
    assert ranks == {1: 1, 2: 1, 3: 2, 4: 3}


def test_mean_matches_spark_avg(spark):
    amounts = [money(x) for x in ("0.01", "0.02", "0.02", "1.00", "333.33", None, "0.05")]
    orders = spark.createDataFrame(
        [(i, 1, 10 + i % 2, 1, a, "completed", None) for i, a in enumerate(amounts)], ORDER_SOURCE
    )
    products = spark.createDataFrame([(10, "A"), (11, "A")], "product_id bigint, category string")
    ours = revenue_by_category(orders, products).first()["avg_order_value"]
    theirs = orders.agg(F.avg("total_amount")).first()[0]
    assert ours == theirs


def test_orphan_orders_flags_both_reasons(spark):
    orders, products, customers = _inputs(spark)
    nulls = spark.createDataFrame([(108, None, None, 1, money(2), "pending", None)], ORDER_SOURCE)
    out = _rows(orphan_orders(orders.unionByName(nulls), products, customers))
    assert out == sorted(
        [(104, 3, 99, "completed", True, False), (105, 9, 12, "pending", False, True),
         (108, None, None, "pending", True, True)],
        key=repr,
    )


def test_reports_aggregate_before_joining(spark, small):
    orders = spark.read.parquet(f"{small}/shop_orders.parquet")
    products = spark.read.parquet(f"{small}/shop_products.parquet")
    plan = revenue_by_category(orders, products)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert "Aggregate [product_id" in plan[join_at:]
    scan = revenue_by_category(orders, products)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,completed)" in scan
    assert "ReadSchema: struct<product_id:bigint,total_amount:decimal(12,2),status:string>" in scan
