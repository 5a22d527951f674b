"""Audits of the append-only history and row counts per stage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.latest import latest_per_key
from tidemark.tables import PARTITION_COLUMNS, RUN_COLUMN, TIMESTAMP_COLUMN, TableSpec

BATCH_COLUMNS = (RUN_COLUMN, TIMESTAMP_COLUMN, *PARTITION_COLUMNS)


def batch_counts(history: DataFrame, key: str) -> DataFrame:
    """Rows and distinct non-NULL keys per ingested batch of one history table.

    A batch is a distinct (run_id, ingestion_timestamp, year, month, day);
    NULLs group together, so the legacy batch is one batch.  Counting runs in
    two aggregations, first per (batch, key) and then per batch, so a batch
    holding most of the rows is spread over the shuffle by its keys.
    """
    per_key = history.groupBy(*BATCH_COLUMNS, key).agg(F.count(F.lit(1)).alias("__rows"))
    return per_key.groupBy(*BATCH_COLUMNS).agg(
        F.sum("__rows").cast("long").alias("row_count"),
        F.count(key).alias("distinct_keys"),
    )


def history_batch_counts(histories: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """``batch_counts`` of several history tables, labelled by table name."""
    parts = [
        batch_counts(df, spec.key).select(F.lit(spec.name).alias("table_name"), *BATCH_COLUMNS, "row_count", "distinct_keys")
        for spec, df in histories.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def deleted_keys(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys the newest snapshot of a history lacks, with the batch that last held them.

    Source deletes never reach the current table: such a key keeps its last
    row there.  The newest snapshot is the batch with the greatest
    ingestion_timestamp (then run_id); a key whose latest row comes from any
    other batch, the legacy one included, was deleted at the source.  The
    newest batch is found by one global aggregate of a single row.
    """
    newest = history.select(F.col(RUN_COLUMN).alias("__run"), F.col(TIMESTAMP_COLUMN).alias("__ts")).orderBy(
        F.col("__ts").desc_nulls_last(), F.col("__run").desc_nulls_last()).limit(1)
    in_newest = F.col(RUN_COLUMN).eqNullSafe(F.col("__run")) & F.col(TIMESTAMP_COLUMN).eqNullSafe(F.col("__ts"))
    gone = latest_per_key(history, spec.key, spec.history_name).join(F.broadcast(newest.select("__run", "__ts")), in_newest, "left_anti")
    return gone.select(
        F.lit(spec.name).alias("table_name"),
        F.col(spec.key).cast("long").alias("key"),
        F.col(RUN_COLUMN).alias("last_run_id"),
        F.col(TIMESTAMP_COLUMN).alias("last_ingestion_timestamp"),
    )
