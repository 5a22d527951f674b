"""Audits of how rows change between the snapshots of a history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.plans.snapshots import order_snapshots, snapshots
from tidemark.tables import CUSTOMERS, ORDERS, RUN_COLUMN, TIMESTAMP_COLUMN, TableSpec


def status_transitions(history: DataFrame) -> DataFrame:
    """How order statuses move between consecutive snapshots of the same order.

    For every pair of consecutive batches holding an order, a change of its
    status (exactly as stored, NULL a value of its own) is one transition.
    Output per (from_status, to_status): the transitions and the distinct
    orders that made them.  Counting is a plain aggregation, so a common move
    such as pending to completed is combined map-side.
    """
    by_order = Window.partitionBy(ORDERS.key).orderBy("version")
    moves = order_snapshots(history).select(
        ORDERS.key,
        F.lag("status").over(by_order).alias("from_status"),
        F.col("status").alias("to_status"),
        (F.row_number().over(by_order) > 1).alias("__has_previous"),
    )
    changed = moves.where(F.col("__has_previous") & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    per_order = changed.groupBy("from_status", "to_status", ORDERS.key).agg(F.count(F.lit(1)).alias("__n"))
    return per_order.groupBy("from_status", "to_status").agg(
        F.sum("__n").cast("long").alias("transition_count"),
        F.count(F.lit(1)).alias("order_count"),
    )


def attribute_changes(history: DataFrame, spec: TableSpec = CUSTOMERS, columns=None) -> DataFrame:
    """Snapshots in which a key's attributes differ from its previous snapshot.

    ``columns`` defaults to the table's source columns other than the key.
    Values compare exactly as stored, NULL equal to NULL.  Output: the key,
    the run id and instant of the snapshot that changed, and the sorted names
    of the changed columns; the first snapshot of a key is not a change.
    """
    columns = sorted(columns or [c for c in spec.columns if c != spec.key])
    by_key = Window.partitionBy(spec.key).orderBy("version")
    flags = [F.when(~F.col(c).eqNullSafe(F.lag(c).over(by_key)), F.lit(c)) for c in columns]
    moves = snapshots(history, spec).select(
        spec.key,
        RUN_COLUMN,
        TIMESTAMP_COLUMN,
        F.array_compact(F.array(*flags)).alias("changed_columns"),
        (F.row_number().over(by_key) > 1).alias("__has_previous"),
    )
    return moves.where(F.col("__has_previous") & (F.size("changed_columns") > 0)).drop("__has_previous")
