"""Versioned tables: publish, read by number, survive a failed write."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.sources.versions import publish, read_version, versions


def _root():
    return tempfile.mkdtemp(prefix="tidemark-versions-") + "/table"


def test_versions_count_up_and_stay_readable(spark):
    root = _root()
    assert publish(spark.range(3), root) == (0, 3)
    assert publish(spark.range(5), root) == (1, 5)
    assert versions(spark, root) == [0, 1]
    assert read_version(spark, root).count() == 5
    assert read_version(spark, root, 0).count() == 3


def test_failed_publish_leaves_previous_version_current(spark):
    root = _root()
    publish(spark.range(4), root)
    # A task that fails halfway through the write.
    broken = spark.range(100).select(F.when(F.col("id") == 57, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        publish(broken, root)
    assert versions(spark, root) == [0]
    assert read_version(spark, root).count() == 4
    # The number of the failed attempt is not reused.
    assert publish(spark.range(2), root)[0] == 2
    with pytest.raises(FileNotFoundError):
        read_version(spark, root, 1)


def test_partitioned_publish(spark):
    root = _root()
    df = spark.range(10).select("id", (F.col("id") % 2).cast("int").alias("year"),
                                F.lit(1).alias("month"), F.lit(1).alias("day"))
    version, rows = publish(df, root, ("year", "month", "day"))
    assert rows == 10
    back = read_version(spark, root, version)
    assert sorted(r["id"] for r in back.where("year = 1").collect()) == [1, 3, 5, 7, 9]


def test_reading_an_empty_table_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        read_version(spark, _root())


def test_delta_setting_selects_the_delta_source(spark):
    spark.conf.set("tidemark.tableFormat", "delta")
    try:
        with pytest.raises(Exception, match="(?i)delta"):
            publish(spark.range(1), _root())
    finally:
        spark.conf.unset("tidemark.tableFormat")
    assert publish(spark.range(1), _root()) == (0, 1)


def test_empty_partitioned_version_reads_back_empty(spark):
    root = _root()
    df = spark.range(5).select("id", F.lit(2026).alias("year"), F.lit(1).alias("month"), F.lit(2).alias("day")).where("id < 0")
    version, rows = publish(df, root, ("year", "month", "day"))
    back = read_version(spark, root, version)
    assert rows == 0 and back.count() == 0
    assert back.dtypes == df.dtypes


def test_versions_keep_column_order_and_types(spark):
    root = _root()
    df = spark.range(6).select(F.col("id").cast("int").alias("year"), F.lit(1).alias("month"), F.lit(2).alias("day"), "id")
    version, _ = publish(df, root, ("year", "month", "day"))
    back = read_version(spark, root, version)
    assert back.dtypes == df.dtypes
    assert sorted(r["id"] for r in back.collect()) == list(range(6))
