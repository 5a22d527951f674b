"""Appending to and reading back a history with evolving file schemas."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from builders import T1, T2, products_history
from tidemark.sources.history import append_history, read_history


def test_legacy_files_without_lineage_read_as_null(spark):
    path = tempfile.mkdtemp(prefix="tidemark-history-") + "/products"
    legacy = products_history(spark, [(1, "Books", None, None)]).drop("ingestion_date", "ingestion_timestamp", "run_id")
    append_history(legacy, path)
    append_history(products_history(spark, [(1, "Home", T1, "a"), (2, "Books", T2, "b")]), path)
    back = read_history(spark, path)
    assert back.columns[-3:] == ["year", "month", "day"]
    assert dict(back.dtypes)["year"] == "int"
    rows = {(r["product_id"], r["category"]): r["run_id"] for r in back.collect()}
    assert rows == {(1, "Books"): None, (1, "Home"): "a", (2, "Books"): "b"}


def test_conflicting_types_are_an_error(spark):
    path = tempfile.mkdtemp(prefix="tidemark-history-") + "/products"
    append_history(products_history(spark, [(1, "Books", T1, "a")]), path)
    clash = products_history(spark, [(2, "Home", T2, "b")]).withColumn("price", F.lit("cheap"))
    append_history(clash, path)
    with pytest.raises(Exception, match="(?i)merg|schema|type"):
        read_history(spark, path).collect()


def test_append_never_rewrites(spark):
    path = tempfile.mkdtemp(prefix="tidemark-history-") + "/products"
    batch = products_history(spark, [(1, "Books", T1, "a")])
    append_history(batch, path)
    append_history(batch, path)
    assert read_history(spark, path).count() == 2
