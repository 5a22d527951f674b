"""Keep a current table up to date while history files arrive as a stream.

Each micro-batch of newly arrived history rows is reduced to its latest row
per key and stored beside the current table, so a small arrival writes only
its own rows.  Readers merge these changes with the stored table
(``read_stored``), keeping per key the newest row, so:

* a late row with an older timestamp never replaces a newer one;
* exact repeats and replayed micro-batches change nothing;
* after a stop, the query resumes from the offsets in its checkpoint folder,
  and a micro-batch interrupted before its commit is replayed harmlessly.

Once ``fold_after`` micro-batches are pending, or when ``fold_changes`` is
called, the merged table is published as the next version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.operators.latest import latest_per_key
from tidemark.plans.layers import read_stored, to_history_layout
from tidemark.sources.versions import changes_root, pending_changes, publish
from tidemark.tables import PARTITION_COLUMNS, TableSpec


def merge_micro_batch(spark: SparkSession, batch: DataFrame, spec: TableSpec, current_root: str, fold_after: int = 100) -> None:
    """Store the latest rows of one micro-batch as a change to the current table."""
    if batch.isEmpty():
        return
    latest = latest_per_key(to_history_layout(batch, spec), spec.key, spec.history_name)
    publish(latest, changes_root(spark, current_root))
    if len(pending_changes(spark, current_root)) >= fold_after:
        fold_changes(spark, current_root, spec)


def fold_changes(spark: SparkSession, current_root: str, spec: TableSpec) -> int | None:
    """Publish the current table with all pending changes as its next version; returns the version written."""
    if not pending_changes(spark, current_root):
        return None
    version, _ = publish(read_stored(spark, current_root, spec), current_root, PARTITION_COLUMNS)
    return version


def stream_current(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    spec: TableSpec,
    current_root: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    fold_after: int = 100,
) -> StreamingQuery:
    """Start the stream from Parquet history files under ``source_path``.

    ``checkpoint_path`` must be durable, shared storage: it records which
    files each micro-batch consumed.  With ``available_now`` the query
    processes everything present and stops; otherwise it polls every
    ``processing_time``.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(source_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_micro_batch(batch.sparkSession, batch, spec, current_root, fold_after)

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
