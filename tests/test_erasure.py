"""Erasing customers: whole lake, untouched files, interruption and repetition."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from builders import T1, T2, customers_history, orders_history, products_history
from tidemark.plans.erase import departed_customers, erase_customers
from tidemark.plans.layers import publish_reports, read_current, read_report, refresh_current
from tidemark.session import work_dir
from tidemark.sources.erasure import replaced_files
from tidemark.sources.history import append_history, read_history
from tidemark.tables import CUSTOMERS, TABLES


@pytest.fixture
def lake(spark):
    """Three customers in two snapshots, published twice; the second snapshot has a file without customer 2."""
    root = work_dir(spark, "test_erasure")
    parts = {"customers": [customers_history(spark, [(k, "A", f"B{k}", "PL", T1, "r1") for k in (1, 2, 3)]),
                           customers_history(spark, [(2, "A", "B", "PL", T2, "r2")]), customers_history(spark, [(3, "A", "New", "PL", T2, "r2")])],
             "products": [products_history(spark, [(5, "Books", T1, "r1")])],
             "orders": [orders_history(spark, [(k, k, 5, 10 * k, "completed", T1, "r1") for k in (1, 2, 3)])]}
    for name, frames in parts.items():
        for frame in frames:
            append_history(frame.coalesce(1), f"{root}/bronze/{name}")
    for _ in range(2):
        refresh_current(spark, {spec: f"{root}/bronze/{spec.name}" for spec in TABLES}, f"{root}/silver")
        publish_reports(spark, f"{root}/silver", f"{root}/gold")
    return root


def _state(spark, root):
    history = sorted((r["customer_id"], r["last_name"], r["day"]) for r in read_history(spark, f"{root}/bronze/customers").collect())
    current = [sorted((r["customer_id"], r["last_name"]) for r in read_current(spark, f"{root}/silver", CUSTOMERS, v).collect()) for v in (0, 1)]
    ranks = [sorted((r["customer_id"], r["rank"]) for r in read_report(spark, f"{root}/gold", "top_customers", v).collect()) for v in (0, 1)]
    return history, current, ranks


def _files(root):
    return {p: p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet") if "/_" not in str(p.relative_to(root))}


def _ids(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "customer_id long")


def test_customer_leaves_every_table_and_other_rows_stay(spark, lake):
    before = _files(lake)
    shop = _ids(spark, 1, 3, 9)
    ids = departed_customers(spark, lake, shop)
    assert [r[0] for r in ids.collect()] == [2]
    assert sorted(map(tuple, erase_customers(spark, lake, ids).collect())) == [("bronze_customers", 2, 2), ("customers", 2, 1), ("top_customers", 2, 1)]
    assert _state(spark, lake) == ([(1, "B1", 2), (3, "B3", 2), (3, "New", 3)], [[(1, "B1"), (3, "New")]] * 2, [[(1, 3), (3, 1)]] * 2)
    assert _files(lake) == before
    # The files of customer 2's rows are replaced, the third file of the history is not.
    assert len(replaced_files(spark, f"{lake}/bronze/customers")) == 2
    # Erasing the rest of the same table later, and once more.
    assert {tuple(r) for r in erase_customers(spark, lake, _ids(spark, 3)).collect()} == {("bronze_customers", 3, 2), ("customers", 3, 1), ("top_customers", 3, 1)}
    assert erase_customers(spark, lake, _ids(spark, 3, 2)).collect() == []
    assert _state(spark, lake) == ([(1, "B1", 2)], [[(1, "B1")]] * 2, [[(1, 3)]] * 2)


@pytest.mark.parametrize("survives", [1, 5])
def test_interrupted_run_shows_whole_tables_and_can_be_repeated(spark, lake, monkeypatch, survives):
    before, write, written = _state(spark, lake), DataFrameWriter.parquet, []

    def failing(self, path, *args, **kwargs):
        if len(written) == survives:
            raise RuntimeError("simulated failure")
        written.append(path)
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing)
    with pytest.raises(RuntimeError, match="simulated"):
        erase_customers(spark, lake, _ids(spark, 2))
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    after = ([r for r in before[0] if r[0] != 2], [[r for r in v if r[0] != 2] for v in before[1]], [[r for r in v if r[0] != 2] for v in before[2]])
    for now, whole, erased in zip(_state(spark, lake), before, after):
        assert now in (whole, erased) or all(v in (a, b) for v, a, b in zip(now, whole, erased))
    erase_customers(spark, lake, _ids(spark, 2))
    assert _state(spark, lake) == after
