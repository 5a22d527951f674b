"""Comparison of a source table with the newest stored snapshot."""

from __future__ import annotations

import re

import tidemark.operators.checks as checks
from tidemark.tables import PRODUCTS

SCHEMA = "product_id bigint, name string, category string, price decimal(12,2)"


def test_tasks_grow_with_the_snapshots_and_results_stay(spark, monkeypatch):
    before = [(i, f"Item {i}", "common", None) for i in range(200)]
    now = [(i, f"Item {i}", "common" if i % 2 else None, None) for i in range(100, 400)]
    # Equal rows of the stored snapshot count once.
    frames = spark.createDataFrame(before + before[:50], SCHEMA), spark.createDataFrame(now, SCHEMA)
    expected = {("product_id", 200, 300, 0, 0, 200, 100), ("name", 200, 300, 0, 0, 200, 100),
                ("category", 200, 300, 0, 150, 0, 0), ("price", 200, 300, 200, 300, 0, 0)}
    for rows_per_task, tasks in ((10, 25 + 30), (100, 3 + 3)):
        monkeypatch.setattr(checks, "ROWS_PER_TASK", rows_per_task, raising=False)
        drift = checks.column_drift(*frames, PRODUCTS)
        assert {tuple(r)[1:] for r in drift.collect()} == expected
        plan = drift._jdf.queryExecution().executedPlan().toString()
        assert re.search(rf"hashpartitioning\(column_name#\d+, value#\d+, {tasks}\)", plan)
