"""Every folder job against its DuckDB statement, on the sf0.01 and odd test tables."""

from __future__ import annotations

import pytest

from table_support import SQL_DIR, assert_same_rows, duckdb_rows, duckdb_sql
from tidemark.plans import jobs

CHECKED = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "generate_orders")


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_job_matches_duckdb(spark, request, scale, name):
    folder = request.getfixturevalue(scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), duckdb_rows(folder, duckdb_sql(name)))


def test_validate_names_the_table_and_missing_columns(spark, small, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("bronze_customers", "bronze_products", "bronze_orders"):
        df = spark.read.parquet(f"{small}/{name}.parquet")
        if name == "bronze_products":
            df = df.drop("ingestion_timestamp", "product_id")
        df.write.parquet(str(folder / f"{name}.parquet"))
    with pytest.raises(RuntimeError, match=r"bronze_products .*\['ingestion_timestamp', 'product_id'\]"):
        jobs.validate_history_columns(spark, str(folder))
    report = {r["table_name"]: r["missing_columns"] for r in jobs.validate_history_columns(spark, str(folder), False).collect()}
    assert report == {"bronze_customers": [], "bronze_products": ["ingestion_timestamp", "product_id"], "bronze_orders": []}


def test_status_versions_read_back_by_number(spark, small):
    from tidemark.plans.backfill import publish_status_versions, read_status_versions
    from tidemark.session import work_dir

    root = work_dir(spark, "test_versions") + "/status"
    numbers = publish_status_versions(spark, jobs.history(spark, small, jobs.ORDERS), root)
    assert numbers == list(range(len(numbers)))
    last = read_status_versions(spark, root, [numbers[-1]])
    current = jobs.orders_summary_by_status(spark, small)
    assert sorted((tuple(r)[3:] for r in last.collect()), key=repr) == sorted((tuple(r) for r in current.collect()), key=repr)
