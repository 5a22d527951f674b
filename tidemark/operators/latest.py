"""Reduce an append-only history to the latest row per business key."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.tables import LINEAGE_COLUMNS, PARTITION_COLUMNS, RUN_COLUMN, TIMESTAMP_COLUMN

_RANK = "__recency_rank"


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required column names absent from ``df``, sorted; reads only the schema."""
    return sorted(set(required).difference(df.columns))


def require_columns(df: DataFrame, required: Sequence[str], table_name: str) -> None:
    """Raise ``RuntimeError`` naming the table and its sorted missing columns."""
    missing = missing_columns(df, required)
    if missing:
        raise RuntimeError(f"{table_name} is missing required columns: {missing}")


def recency_order(columns: Sequence[str] = LINEAGE_COLUMNS) -> list[Column]:
    """Newest first: greater ingestion instant, then greater run id, then later day.

    NULL sorts below every value in each part, so legacy rows without lineage
    lose to any stamped row but survive when alone.  Lineage columns that are
    not among ``columns`` take no part.
    """
    return [F.col(c).desc_nulls_last() for c in (TIMESTAMP_COLUMN, RUN_COLUMN, *PARTITION_COLUMNS) if c in columns]


def latest_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    table_name: str = "table",
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Exactly one whole row per key: the first under ``order`` (default: recency).

    The whole winning row is kept, NULL fields included; nothing falls back to
    an older version.  NULL keys form one group.  Rows tied on every ordering
    column are copies, as the history guarantees, so any of them may win.

    Spark plans this as a partial top-1 before the shuffle on the key and a
    final top-1 after it (``WindowGroupLimit``), so a key with many versions
    sends at most one row per input partition across the network.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    require_columns(df, keys + [TIMESTAMP_COLUMN], table_name)
    order = list(order) if order is not None else recency_order(df.columns)
    window = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn(_RANK, F.row_number().over(window))
        .where(F.col(_RANK) == 1)
        .drop(_RANK)
    )


def ingested_by(df: DataFrame, instant: dt.datetime | str) -> DataFrame:
    """History rows ingested at or before ``instant``, plus the unstamped legacy rows.

    The predicate is a plain comparison, so it reaches the Parquet scan.
    """
    if isinstance(instant, str):
        instant = dt.datetime.fromisoformat(instant)
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    ts = F.col(TIMESTAMP_COLUMN)
    return df.where(ts.isNull() | (ts <= F.lit(instant).cast("timestamp")))


def latest_as_of(
    df: DataFrame, keys: str | Sequence[str], instant: dt.datetime | str, table_name: str = "table"
) -> DataFrame:
    """The current table as it stood at ``instant``."""
    require_columns(df, ([keys] if isinstance(keys, str) else list(keys)) + [TIMESTAMP_COLUMN], table_name)
    return latest_per_key(ingested_by(df, instant), keys, table_name)
