"""Watch the order history as a stream and report orders that stay pending for too long.

Each micro-batch adds its findings to a versioned table of reports, as rows
``(order_id, reported_at, resolved_at)``.  Of several rows for an order the one
with the earliest report counts, then the one with the earliest resolution.
That rule does not depend on the order in which rows are written, so

* late rows correct both instants;
* repeated rows and replayed micro-batches change nothing;
* only orders that were ever stalled are kept, not every order.

A new or earlier report may have been resolved by rows that arrived before it.
They are looked up in the history itself, from the report's instant on; while
snapshots arrive in order, that reads the newest files only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.session import checkpoint_root
from tidemark.sources.history import read_history
from tidemark.sources.versions import changes_root, has_version, pending_changes, publish, read_changes, read_version
from tidemark.streaming.files import stream_files
from tidemark.tables import TIMESTAMP_COLUMN

REPORT_SCHEMA = "order_id bigint, reported_at timestamp, resolved_at timestamp"
_MOVED_ON = "NOT coalesce(status = 'pending', false)"


def read_stalled(spark: SparkSession, root: str) -> DataFrame:
    """``order_id``, ``reported_at`` and ``resolved_at`` (null while pending) of every order reported so far."""
    parts = [*read_changes(spark, root), *([read_version(spark, root)] if has_version(spark, root) else [])]
    rows = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], REPORT_SCHEMA)
    best = F.min(F.struct("reported_at", F.col("resolved_at").isNull().alias("open"), "resolved_at")).alias("best")
    return rows.groupBy("order_id").agg(best).select("order_id", "best.reported_at", "best.resolved_at")


def report_micro_batch(batch: DataFrame, history: DataFrame, root: str, after_hours: int = 168, fold_after: int = 100) -> None:
    """Store what one micro-batch of history rows says about stalled orders.

    An order is stalled at a snapshot that shows it pending at least
    ``after_hours`` after its order date.  Rows without one of status, order date
    and snapshot instant report nothing; any other status resolves a report.
    """
    spark, at = batch.sparkSession, F.col(TIMESTAMP_COLUMN)
    checkpoint_root(spark)
    rows, known = batch.where(at.isNotNull()).select("order_id", "status", "order_date", at.alias("at")), read_stalled(spark, root)
    overdue = F.col("at") >= F.col("order_date") + F.make_dt_interval(hours=F.lit(after_hours))
    stalled = rows.where((F.col("status") == "pending") & overdue).groupBy("order_id").agg(F.min("at").alias("reported_at"))
    earlier = known.select("order_id", F.col("reported_at").alias("known_at"))
    moved = stalled.join(earlier, "order_id", "left").where("known_at IS NULL OR reported_at < known_at").drop("known_at").checkpoint()
    first = moved.agg(F.min("reported_at")).first()[0]

    def resolved(reports: DataFrame, later: DataFrame, how: str) -> DataFrame:
        found = later.join(reports, "order_id").where("at > reported_at").groupBy("order_id", "reported_at").agg(F.min("at").alias("resolved_at"))
        return reports.join(found, ["order_id", "reported_at"], how)

    changes = resolved(known.drop("resolved_at"), rows.where(_MOVED_ON).select("order_id", "at"), "inner")
    if first is not None:
        since = history.where((at > F.lit(first)) & F.expr(_MOVED_ON)).select("order_id", at.alias("at"))
        changes = changes.unionByName(resolved(moved, since, "left"))
    # Resolutions that are known already add nothing.
    news = changes.join(known, ["order_id", "reported_at"], "left_anti").unionByName(
        changes.join(known.withColumnRenamed("resolved_at", "before"), ["order_id", "reported_at"]).where("before IS NULL OR resolved_at < before").drop("before"))
    news = news.checkpoint()
    if news.isEmpty():
        return
    publish(news, changes_root(spark, root))
    if len(pending_changes(spark, root)) >= fold_after:
        publish(read_stalled(spark, root), root)


def watch_stalled(spark: SparkSession, source_path: str, schema: StructType, root: str, checkpoint_path: str, after_hours: int = 168, **how) -> StreamingQuery:
    """Report stalled orders into the versioned table at ``root`` while history files arrive; see ``stream_files`` for the options."""
    def report(batch: DataFrame) -> None:
        report_micro_batch(batch, read_history(batch.sparkSession, source_path, schema), root, after_hours)

    return stream_files(spark, source_path, schema, report, checkpoint_path, **how)
