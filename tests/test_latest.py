"""Latest row per key over an append-only history."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import T1, T2, UTC, products_history
from tidemark.operators.latest import latest_as_of, latest_per_key, missing_columns, require_columns


def _values(df):
    return sorted(((r["product_id"], r["category"]) for r in df.collect()), key=repr)


def test_newest_whole_row_wins(spark):
    # Rows are (key, value, ingestion_timestamp, run_id); T1 < T2.
    history = products_history(spark, [
        (1, "old", T1, "a"), (1, "new", T2, "b"),
        (2, "legacy", None, None), (2, "stamped", T1, "a"),
        (3, "legacy", None, None),
        (4, "x", T1, "a"), (4, None, T2, "b"),
        (5, "x", T1, "a"), (5, "y", T1, "b"),
        (None, "x", T1, "a"), (None, "y", T2, "b"),
    ])
    got = _values(latest_per_key(history, "product_id", "bronze_products"))
    assert got == sorted([(1, "new"), (2, "stamped"), (3, "legacy"), (4, None), (5, "y"), (None, "y")], key=repr)


def test_later_day_breaks_a_remaining_tie(spark):
    history = products_history(spark, [(1, "early", None, None), (1, "late", None, None)])
    history = history.withColumn("day", F.when(F.col("category") == "late", 9).otherwise(1))
    assert _values(latest_per_key(history, "product_id")) == [(1, "late")]


def test_missing_columns_raise_with_table_and_sorted_names(spark):
    history = products_history(spark, [(1, "a", T1, "r")]).drop("ingestion_timestamp", "product_id")
    assert missing_columns(history, ["product_id", "ingestion_timestamp"]) == ["ingestion_timestamp", "product_id"]
    with pytest.raises(RuntimeError, match=r"bronze_products .*\['ingestion_timestamp', 'product_id'\]"):
        latest_per_key(history, "product_id", "bronze_products")
    with pytest.raises(RuntimeError, match="bronze_products"):
        require_columns(history, ["product_id"], "bronze_products")


def test_empty_history_gives_empty_result_with_same_schema(spark):
    history = products_history(spark, [(1, "a", T1, "r")]).limit(0)
    out = latest_per_key(history, "product_id")
    assert out.schema == history.schema
    assert out.count() == 0


def test_as_of_keeps_legacy_rows_and_rows_up_to_the_instant(spark):
    history = products_history(spark, [
        (1, "legacy", None, None), (1, "first", T1, "a"), (1, "second", T2, "b"),
        (2, "future", T2, "b"),
    ])
    instant = dt.datetime(2024, 1, 2, 12, tzinfo=UTC)
    assert _values(latest_as_of(history, "product_id", instant)) == [(1, "first")]
    assert _values(latest_as_of(history, "product_id", dt.datetime(2030, 1, 1, tzinfo=UTC))) == _values(
        latest_per_key(history, "product_id")
    )


def test_plan_limits_before_and_after_the_shuffle(spark, small):
    history = spark.read.parquet(f"{small}/bronze_orders.parquet")
    plan = latest_per_key(history, "order_id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_as_of_filter_reaches_the_scan(spark, small):
    history = spark.read.parquet(f"{small}/bronze_orders.parquet")
    plan = latest_as_of(history, "order_id", dt.datetime(2026, 12, 8, tzinfo=UTC))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(IsNull(ingestion_timestamp)" in plan


rows = st.lists(
    st.tuples(
        st.integers(0, 4),
        st.sampled_from(["a", "b", None]),
        st.sampled_from([None, T1, T2]),
        st.sampled_from([None, "r1", "r2"]),
    ),
    max_size=25,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows)
def test_result_ignores_row_order_and_exact_copies(spark, rows):
    # Rows equal in key and lineage must be copies, so derive the value from them.
    fixed = [(k, f"{k}-{ts}-{r}", ts, r) for k, _, ts, r in rows]
    once = _values(latest_per_key(products_history(spark, fixed), "product_id"))
    shuffled = list(reversed(fixed)) + fixed[: len(fixed) // 2]
    again = latest_per_key(products_history(spark, shuffled).repartition(3), "product_id")
    assert _values(again) == once
    assert _values(latest_per_key(latest_per_key(products_history(spark, fixed), "product_id"), "product_id")) == once
