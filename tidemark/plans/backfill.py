"""Backfill the version history of the status report, one version per batch.

Version ``v`` is the status summary of the orders as they stood after batch
``v`` (batches in ingestion order, the unstamped legacy batch first).  All
versions come out of one distributed pass instead of one rebuild per batch:
each order contributes, at every batch it appears in, +1 to its new status
and -1 to the status it had before.  Summing those changes per (version,
status) and accumulating over versions gives every summary, and only one row
per order and batch is gathered by order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.shares import share_percent
from tidemark.operators.latest import require_columns
from tidemark.operators.reports import MONEY_SUM
from tidemark.plans.snapshots import batch_versions, order_snapshots
from tidemark.session import checkpoint_root
from tidemark.sources.versions import publish, read_versions
from tidemark.tables import ORDERS, RUN_COLUMN, TIMESTAMP_COLUMN

SUMMARY_COLUMNS = ("version", "run_id", "ingestion_timestamp", "status", "order_count", "total_revenue", "pct_of_total")


def status_summary_history(history: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Status summary after every batch, as one DataFrame keyed by (version, status).

    ``versions`` are the history's numbered batches, if already at hand.
    """
    require_columns(history, [ORDERS.key, TIMESTAMP_COLUMN], ORDERS.history_name)
    versions = versions or batch_versions(history)
    per_batch = order_snapshots(history, versions)
    by_order = Window.partitionBy(ORDERS.key).orderBy("version")
    changes = per_batch.select(
        "version",
        "status",
        "total_amount",
        F.lag("status").over(by_order).alias("__old_status"),
        F.lag("total_amount").over(by_order).alias("__old_amount"),
        (F.row_number().over(by_order) > 1).alias("__seen"),
    )
    delta = F.explode(
        F.array(
            F.struct(
                F.col("status").alias("status"),
                F.lit(1).cast("long").alias("n"),
                F.col("total_amount").cast(MONEY_SUM).alias("amount"),
                F.col("total_amount").isNotNull().cast("long").alias("priced"),
                F.lit(True).alias("keep"),
            ),
            F.struct(
                F.col("__old_status").alias("status"),
                F.lit(-1).cast("long").alias("n"),
                (-F.col("__old_amount")).cast(MONEY_SUM).alias("amount"),
                (-F.col("__old_amount").isNotNull().cast("long")).alias("priced"),
                F.col("__seen").alias("keep"),
            ),
        )
    )
    moves = changes.select("version", delta.alias("d")).where("d.keep").select("version", "d.*")
    per_version = moves.groupBy("version", "status").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.sum("priced").alias("priced")
    )
    last_version = versions.agg(F.max("version")).first()[0]
    # Every (version, status) from a status' first change onwards: the rows of the output.
    first_seen = per_version.groupBy("status").agg(F.min("version").alias("__first"))
    grid = first_seen.select("status", F.explode(F.sequence("__first", F.lit(last_version))).alias("version"))
    running = Window.partitionBy("status").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    changes_at = per_version.select(
        F.col("status").alias("__status"), F.col("version").alias("__at"), "n", "amount", "priced"
    )
    same_cell = F.col("status").eqNullSafe(F.col("__status")) & (F.col("version") == F.col("__at"))
    filled = grid.join(changes_at, same_cell, "left").select(
        "version",
        "status",
        F.sum(F.coalesce("n", F.lit(0))).over(running).alias("order_count"),
        F.sum(F.coalesce("amount", F.lit(0).cast(MONEY_SUM))).over(running).alias("__revenue"),
        F.sum(F.coalesce("priced", F.lit(0))).over(running).alias("__priced"),
    ).where(F.col("order_count") > 0)
    total = F.sum("order_count").over(Window.partitionBy("version"))
    summary = filled.join(versions, "version").select(
        F.col("version").cast("int").alias("version"),
        RUN_COLUMN,
        TIMESTAMP_COLUMN,
        "status",
        F.col("order_count").cast("long").alias("order_count"),
        F.when(F.col("__priced") > 0, F.col("__revenue")).cast(MONEY_SUM).alias("total_revenue"),
        share_percent(F.col("order_count"), total).alias("pct_of_total"),
    )
    return summary


def publish_versions(summaries: DataFrame, report_root: str, count: int) -> list[int]:
    """Publish rows of ``version`` 0 .. ``count``-1 as versions 0 .. ``count``-1 of ``report_root``.

    The summaries are checkpointed once; each publish then writes the few
    rows of one version (possibly none).  ``report_root`` must be a new table,
    so that version numbers line up.  Returns the version numbers written.
    """
    checkpoint_root(summaries.sparkSession)
    stored = summaries.checkpoint(eager=True)
    written = []
    for version in range(count):
        number, _ = publish(stored.where(F.col("version") == version).coalesce(1), report_root)
        if number != version:
            raise RuntimeError(f"{report_root} already holds versions; backfill into a new table")
        written.append(number)
    return written


def publish_status_versions(spark: SparkSession, history: DataFrame, report_root: str) -> list[int]:
    """Publish the status summary after each batch as versions 0, 1, ... of ``report_root``."""
    versions = batch_versions(history)
    return publish_versions(status_summary_history(history, versions), report_root, versions.count())


def read_status_versions(spark: SparkSession, report_root: str, numbers: list[int]) -> DataFrame:
    """Read the given versions of the status report back and stack them."""
    return read_versions(spark, report_root, numbers).select(*SUMMARY_COLUMNS)
