"""Per-batch snapshots of a history: each key as every batch stored it.

A batch is a distinct (run_id, ingestion_timestamp) pair; there is one per
run.  Rows are reduced to one per key and batch before batches are numbered or
anything is gathered by key, so repeated rows of a key stay spread out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.latest import latest_per_key, require_columns
from tidemark.session import checkpoint_root
from tidemark.tables import ORDERS, RUN_COLUMN, TIMESTAMP_COLUMN, TableSpec


def batch_versions(history: DataFrame) -> DataFrame:
    """Distinct (run_id, ingestion_timestamp) batches numbered from 0 in ingestion order.

    Instants never leave Spark, so no time zone can merge or lose a batch.
    The table has one row per run; it is stored once, as several steps read it.
    """
    checkpoint_root(history.sparkSession)
    order = Window.orderBy(F.col(TIMESTAMP_COLUMN).asc_nulls_first(), F.col(RUN_COLUMN).asc_nulls_first())
    batches = history.select(RUN_COLUMN, TIMESTAMP_COLUMN).distinct()
    return batches.withColumn("version", (F.row_number().over(order) - 1).cast("int")).checkpoint()


def order_snapshots(history: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """One row per order and batch: the order as that batch stored it, with the batch's version."""
    return snapshots(history, ORDERS, versions)


def snapshots(history: DataFrame, spec: TableSpec, versions: DataFrame | None = None) -> DataFrame:
    """One row per key and batch: the row as that batch stored it, with the batch's version."""
    require_columns(history, [spec.key, TIMESTAMP_COLUMN], spec.history_name)
    if versions is None:
        versions = batch_versions(history)
    # One row per run.
    lookup = F.broadcast(versions.select(F.col(RUN_COLUMN).alias("__run"), F.col(TIMESTAMP_COLUMN).alias("__ts"), "version"))
    same_batch = F.col(RUN_COLUMN).eqNullSafe(F.col("__run")) & F.col(TIMESTAMP_COLUMN).eqNullSafe(F.col("__ts"))
    rows = latest_per_key(history, [spec.key, RUN_COLUMN, TIMESTAMP_COLUMN], spec.history_name)
    return rows.join(lookup, same_batch).drop("__run", "__ts")
