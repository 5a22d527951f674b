"""The category report after every run equals a rebuild per run."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import T1, T2, UTC, orders_history, products_history
from tidemark.operators.latest import latest_per_key
from tidemark.operators.reports import revenue_by_category
from tidemark.plans.versions_report import revenue_by_category_history, run_versions

import datetime as dt

T3 = dt.datetime(2024, 1, 4, 1, 0, tzinfo=UTC)


def _inputs(spark):
    # Invented histories: a category change, a late product, a refund, a row with a run id but no instant.
    products = products_history(spark, [
        (10, "Books", None, None), (10, "Books", T1, "r1"), (10, "Home", T2, "r2"), (10, "Home", T3, "r3"),
        (11, None, T2, "r2"), (11, None, T3, "r3"),
    ])
    orders = orders_history(spark, [
        (1, 1, 10, 5, "completed", None, None), (1, 1, 10, 5, "completed", T1, "r1"), (1, 1, 10, 5, "refunded", T3, "r3"),
        (2, 1, 11, 7, "completed", T1, "r1"), (2, 1, 11, 7, "completed", T2, "r2"),
        (3, 2, 10, None, "completed", T2, "r2"), (3, 2, 10, 4, "completed", T3, "r3"),
        (4, 2, 10, 9, "pending", T1, "r1"), (4, 2, 10, 9, "completed", None, "r2"),
    ])
    return orders, products


def _brute_force(spark, orders, products):
    versions = sorted((r["version"], r["run_id"]) for r in run_versions(orders, products).collect())
    rows = []
    for version, run_id in versions:
        runs = [r for v, r in versions if v <= version]
        def upto(df):
            cond = F.lit(False)
            for r in runs:
                cond = cond | F.col("run_id").eqNullSafe(F.lit(r))
            return df.where(cond)
        report = revenue_by_category(latest_per_key(upto(orders), "order_id"), latest_per_key(upto(products), "product_id"))
        rows += [(version, run_id) + tuple(r) for r in report.collect()]
    return sorted(rows, key=repr)


def test_matches_a_rebuild_per_run(spark):
    orders, products = _inputs(spark)
    got = sorted((tuple(r) for r in revenue_by_category_history(orders, products).collect()), key=repr)
    assert got == _brute_force(spark, orders, products)
    assert len({r[0] for r in got}) == 4
