"""Hourly order revenue from the order history read as a stream, late orders counted apart.

An order counts once, as its first history row shows it.  Each micro-batch adds
the first rows of new orders, and the instants of the snapshots it saw, to a
versioned table.  The hours are summed from that table when they are read.  So
an hour's revenue grows while its orders arrive, and repeated rows, other
splits and replayed micro-batches neither lose an order nor count it twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.operators.reports import MONEY_SUM
from tidemark.sources.versions import changes_root, has_version, pending_changes, publish, read_changes, read_version
from tidemark.streaming.files import stream_files
from tidemark.tables import PARTITION_COLUMNS, RUN_COLUMN, TIMESTAMP_COLUMN

# Lowest first, nulls lowest: the row with which an order arrives.
_ARRIVAL = (TIMESTAMP_COLUMN, RUN_COLUMN, *PARTITION_COLUMNS)
_KEPT = ("order_date", "total_amount")


def _first_rows(rows: DataFrame) -> DataFrame:
    """The first row of every order, and one row without an order per snapshot instant."""
    first = F.min(F.struct(*_ARRIVAL, *_KEPT)).alias("first")
    orders = rows.where("order_id IS NOT NULL").groupBy("order_id").agg(first).select("order_id", "first.*")
    instants = rows.where(F.col(TIMESTAMP_COLUMN).isNotNull()).select(TIMESTAMP_COLUMN).distinct()
    return orders.unionByName(instants, allowMissingColumns=True)


def _stored(spark: SparkSession, root: str) -> DataFrame | None:
    parts = [*read_changes(spark, root), *([read_version(spark, root)] if has_version(spark, root) else [])]
    return reduce(DataFrame.unionByName, parts) if parts else None


def add_arrivals(batch: DataFrame, root: str, fold_after: int = 100) -> None:
    """Store the orders and snapshot instants of one micro-batch that are not known yet."""
    spark = batch.sparkSession
    new, known = _first_rows(batch.select("order_id", *_ARRIVAL, *_KEPT)), _stored(spark, root)
    if known is not None:
        held = known.select(F.col("order_id").alias("held"), F.struct(*_ARRIVAL).alias("since"))
        new = new.join(held, F.col("order_id").eqNullSafe(F.col("held")) & (F.col("since") <= F.struct(*_ARRIVAL)) & (
            F.col("order_id").isNotNull() | (F.col(f"since.{TIMESTAMP_COLUMN}") == F.col(TIMESTAMP_COLUMN))), "left_anti")
    publish(new, changes_root(spark, root))
    if len(pending_changes(spark, root)) >= fold_after:
        publish(_first_rows(_stored(spark, root)), root)


def hourly_revenue(spark: SparkSession, root: str, late_hours: int = 24) -> DataFrame:
    """``order_count`` and ``revenue`` per UTC hour of the order date, and ``late_count`` and ``late_revenue`` of late orders.

    An order is late if it is dated more than ``late_hours`` before the last
    snapshot preceding the one with which it arrived: that snapshot should have
    shown it.  Orders without a date don't count.
    """
    rows = _first_rows(_stored(spark, root))
    at = F.col(TIMESTAMP_COLUMN)
    # One row per snapshot.
    instants = rows.where("order_id IS NULL").select(at.alias("snapshot")).withColumn("previous", F.lag("snapshot").over(Window.orderBy("snapshot")))
    placed = rows.where("order_id IS NOT NULL AND order_date IS NOT NULL").join(instants, at == F.col("snapshot"), "left")
    late = F.coalesce(F.col("order_date") < F.col("previous") - F.make_dt_interval(hours=F.lit(late_hours)), F.lit(False))
    hour = F.timestamp_seconds(F.floor(F.unix_micros("order_date") / 3_600_000_000) * 3600)
    money = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("total_amount"))), F.lit(0)).cast(MONEY_SUM)
    return placed.withColumn("late", late).groupBy(hour.alias("hour_start")).agg(
        F.count_if(~F.col("late")).alias("order_count"), money(~F.col("late")).alias("revenue"), F.count_if("late").alias("late_count"), money(F.col("late")).alias("late_revenue"))


def stream_arrivals(spark: SparkSession, source_path: str, schema: StructType, root: str, checkpoint_path: str, **how) -> StreamingQuery:
    """Keep the table of arrivals at ``root`` up to date while history files arrive; see ``stream_files`` for the options."""
    return stream_files(spark, source_path, schema, lambda batch: add_arrivals(batch, root), checkpoint_path, **how)
