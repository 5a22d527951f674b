"""Start a stream over arriving history files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def stream_files(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    handle: Callable[[DataFrame], None],
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Give every micro-batch of rows that arrive as Parquet files under ``source_path`` to ``handle``.

    ``checkpoint_path`` must be durable, shared storage: a query started again
    with it goes on after the last finished micro-batch.  With ``available_now``
    the query takes what has arrived and stops; otherwise it polls every
    ``processing_time``.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = reader.parquet(source_path).writeStream.foreachBatch(lambda batch, _: handle(batch)).option("checkpointLocation", checkpoint_path)
    trigger = {"availableNow": True} if available_now or not processing_time else {"processingTime": processing_time}
    return writer.trigger(**trigger).start()
