"""Small hand-made tables for unit tests.  All rows are invented for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

UTC = dt.timezone.utc
T1 = dt.datetime(2024, 1, 2, 1, 0, tzinfo=UTC)
T2 = dt.datetime(2024, 1, 3, 1, 0, tzinfo=UTC)

CUSTOMER_HISTORY = (
    "customer_id bigint, first_name string, last_name string, email string, country string, "
    "ingestion_date date, year int, month int, day int, ingestion_timestamp timestamp, run_id string"
)
PRODUCT_HISTORY = (
    "product_id bigint, name string, category string, price decimal(12,2), "
    "ingestion_date date, year int, month int, day int, ingestion_timestamp timestamp, run_id string"
)
ORDER_HISTORY = (
    "order_id bigint, customer_id bigint, product_id bigint, quantity int, total_amount decimal(12,2), "
    "status string, order_date timestamp, ingestion_date date, year int, month int, day int, "
    "ingestion_timestamp timestamp, run_id string"
)
ORDER_SOURCE = (
    "order_id bigint, customer_id bigint, product_id bigint, quantity int, total_amount decimal(12,2), "
    "status string, order_date timestamp"
)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def lineage(ts: dt.datetime | None, run_id: str | None, day: tuple[int, int, int] = (2024, 1, 1)):
    y, m, d = day
    date = ts.date() if ts else None
    if ts:
        y, m, d = ts.year, ts.month, ts.day
    return (date, y, m, d, ts, run_id)


def customers_history(spark: SparkSession, rows) -> DataFrame:
    """Rows of (customer_id, first, last, country, ts, run_id)."""
    data = [(k, f, l, f"{k}@example.com", c) + lineage(ts, r) for k, f, l, c, ts, r in rows]
    return spark.createDataFrame(data, CUSTOMER_HISTORY)


def products_history(spark: SparkSession, rows) -> DataFrame:
    """Rows of (product_id, category, ts, run_id)."""
    data = [(k, f"Item {k}", cat, money(10)) + lineage(ts, r) for k, cat, ts, r in rows]
    return spark.createDataFrame(data, PRODUCT_HISTORY)


def orders_history(spark: SparkSession, rows) -> DataFrame:
    """Rows of (order_id, customer_id, product_id, amount, status, ts, run_id)."""
    when = dt.datetime(2023, 12, 1, tzinfo=UTC)
    data = [(k, c, p, 1, money(a), s, when) + lineage(ts, r) for k, c, p, a, s, ts, r in rows]
    return spark.createDataFrame(data, ORDER_HISTORY)
