"""A small, repeatable sample of a table for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.latest import latest_per_key


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``key``.

    Spark plans a per-partition top-n followed by a merge of at most
    ``n`` rows per partition, so no full sort takes place.
    """
    return df.orderBy(key).limit(n)


def preview_latest(history: DataFrame, key: str, n: int = 5, table_name: str = "table") -> DataFrame:
    """The latest rows of the ``n`` smallest keys of a history.

    The keys are found first, from their column alone; only their rows are
    read whole and reduced to the latest.
    """
    keys = history.select(F.col(key).alias("__key")).distinct().orderBy("__key").limit(n)
    rows = history.join(F.broadcast(keys), F.col(key).eqNullSafe(F.col("__key")), "left_semi")
    return latest_per_key(rows, key, table_name)
