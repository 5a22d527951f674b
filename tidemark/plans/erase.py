"""Erase customers from the whole lake: history, current table and published rankings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.erasure import erase_rows
from tidemark.sources.history import read_history, read_history_files
from tidemark.sources.versions import read_version_files, stored_versions
from tidemark.tables import CUSTOMERS, PARTITION_COLUMNS


def departed_customers(spark: SparkSession, lake_root: str, customers: DataFrame) -> DataFrame:
    """Ids that the customer history holds and the shop's ``customers`` lack."""
    history = read_history(spark, f"{lake_root.rstrip('/')}/bronze/{CUSTOMERS.name}")
    return history.select(CUSTOMERS.key).distinct().join(customers.select(CUSTOMERS.key), CUSTOMERS.key, "left_anti")


def erase_customers(spark: SparkSession, lake_root: str, ids: DataFrame) -> DataFrame:
    """Erase the customers in ``ids`` (column ``customer_id``) and report their rows per table.

    They leave the history, every version of the current table with the changes
    streamed to it, and every version of the ``top_customers`` report; other rows,
    ranks included, stay as they are.  Orders keep their ``customer_id``, as in
    the shop.  Each table switches at once (see ``sources.erasure``).  The job can
    be repeated after a failure: it then erases what is still there.

    Returns ``table_name``, ``customer_id`` and ``rows_erased``; of versioned
    tables, only rows of the newest version are counted.
    """
    root = lake_root.rstrip("/")
    history = f"{root}/bronze/{CUSTOMERS.name}"
    # Published first and the history last: after a failure the history still tells whom to erase.
    erased = []
    for name, table, partition_by in (("top_customers", f"{root}/gold/top_customers", ()), (CUSTOMERS.name, f"{root}/silver/{CUSTOMERS.name}", PARTITION_COLUMNS)):
        found = [erase_rows(spark, path, read_version_files(spark, path), ids, partition_by) for path in stored_versions(spark, table)]
        erased += [(name, rows) for rows in found[:1]]
    erased.append((CUSTOMERS.history_name, erase_rows(spark, history, read_history_files(spark, history), ids, PARTITION_COLUMNS)))
    return reduce(DataFrame.unionByName, [rows.select(F.lit(name).alias("table_name"), CUSTOMERS.key, "rows_erased") for name, rows in erased])
