"""Seeded generators: value ranges, valid references, independence from partitioning."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from table_support import assert_same_rows, duckdb_rows, duckdb_sql
from tidemark.operators.generate import CATEGORIES, STATUSES, generate_customers, generate_orders, generate_products
from tidemark.plans import jobs


def test_generated_tables_have_the_promised_shape(spark):
    customers = generate_customers(spark, 40, seed=7)
    products = generate_products(spark, 12, seed=7)
    orders = generate_orders(customers, products, 300, seed=7, end="2026-06-01 00:00:00").cache()
    assert customers.count() == 40 and products.count() == 12 and orders.count() == 300
    prices = [r["price"] for r in products.collect()]
    assert all(Decimal("5.00") <= p <= Decimal("500.00") for p in prices)
    assert {r["category"] for r in products.collect()} <= set(CATEGORIES)
    names = [r["name"] for r in products.collect()]
    assert all(len(n.split(" ")) == 2 and all(w[0].isupper() for w in n.split(" ")) for n in names)
    rows = orders.collect()
    assert sorted(r["order_id"] for r in rows) == list(range(1, 301))
    assert {r["status"] for r in rows} <= set(STATUSES)
    assert {r["quantity"] for r in rows} <= {1, 2, 3, 4, 5}
    assert {r["customer_id"] for r in rows} <= set(range(1, 41))
    price_of = {r["product_id"]: r["price"] for r in products.collect()}
    assert all(r["total_amount"] == price_of[r["product_id"]] * r["quantity"] for r in rows)
    end = dt.datetime(2026, 6, 1)
    assert all(end - dt.timedelta(days=365) <= r["order_date"] < end for r in rows)


def test_same_rows_whatever_the_partitioning(spark):
    customers = generate_customers(spark, 30, seed=3)
    products = generate_products(spark, 9, seed=3)
    base = sorted(tuple(r) for r in generate_orders(customers, products, 200, seed=3).collect())
    spread = sorted(tuple(r) for r in generate_orders(customers.repartition(7), products.repartition(5), 200, seed=3).collect())
    assert base == spread
    other = sorted(tuple(r) for r in generate_orders(customers, products, 200, seed=4).collect())
    assert other != base


def test_null_price_gives_null_total(spark):
    customers = generate_customers(spark, 3)
    products = spark.createDataFrame([(1, "A B", "Home", None)], "product_id bigint, name string, category string, price decimal(12,2)")
    assert {r["total_amount"] for r in generate_orders(customers, products, 20).collect()} == {None}


def test_generate_orders_matches_duckdb(spark, small):
    assert_same_rows(jobs.generate_orders(spark, small), duckdb_rows(small, duckdb_sql("generate_orders")))
