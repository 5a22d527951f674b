"""The three layers of the pipeline as jobs over folders.

* bronze: ``ingest_batch`` extracts the source tables over JDBC, stamps them
  with one run and appends them to their histories.
* silver: ``refresh_current`` rebuilds each current table from its whole
  history and publishes it as a new version.
* gold: ``publish_reports`` recomputes the reports from the current tables
  and publishes each as a new version.

Every job counts the rows it writes on the write itself and returns the
counts as a small DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.lineage import Run
from tidemark.operators.latest import latest_per_key
from tidemark.operators.reports import orders_summary_by_status, revenue_by_category, top_customers
from tidemark.operators.stamp import stamp
from tidemark.sources.history import append_history, read_history
from tidemark.sources.jdbc import KeyRanges, key_ranges, read_table
from tidemark.sources.versions import has_version, publish, read_changes, read_version
from tidemark.tables import CUSTOMERS, ORDERS, PARTITION_COLUMNS, PRODUCTS, TABLES, TableSpec

INGEST_SCHEMA = (
    "table_name string, row_count bigint, run_id string, ingestion_date date, "
    "year int, month int, day int, ingestion_timestamp timestamp"
)
COUNT_SCHEMA = "table_name string, row_count bigint"
REPORT_COUNT_SCHEMA = "report_name string, row_count bigint"
REPORTS = ("revenue_by_category", "orders_summary_by_status", "top_customers")


def to_history_layout(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Columns in history order: source columns, then lineage, then any others."""
    known = [c for c in spec.history_columns if c in df.columns]
    return df.select(*known, *[c for c in df.columns if c not in known])


def ingest_batch(
    spark: SparkSession,
    url: str,
    history_root: str,
    run: Run,
    tables: Sequence[TableSpec] = TABLES,
    properties: Mapping[str, str] | None = None,
    splits: Mapping[str, KeyRanges] | None = None,
    fetchsize: int | None = None,
    split_partitions: int | None = None,
) -> DataFrame:
    """Extract each source table whole, stamp it with ``run`` and append it.

    Source table ``spec.source_table`` goes to ``<history_root>/<spec.name>``.  A
    retry is a new run and appends another batch; nothing written before
    changes.  A table is read in parallel key ranges when ``splits`` names
    them, or, with ``split_partitions``, over that many ranges of its
    business key between the key's MIN and MAX.  Returns one row per table
    with the rows appended and the lineage values written.
    """
    rows = []
    for spec in tables:
        split = (splits or {}).get(spec.name)
        if split is None and split_partitions:
            split = key_ranges(spark, url, spec.source_table, spec.key, split_partitions, properties)
        source = read_table(spark, url, spec.source_table, properties, split, fetchsize)
        observation = Observation()
        batch = stamp(source, run).observe(observation, F.count(F.lit(1)).alias("rows"))
        append_history(batch, f"{history_root.rstrip('/')}/{spec.name}")
        rows.append((spec.name, int(observation.get["rows"]), run.run_id, run.day,
                     run.day.year, run.day.month, run.day.day, run.at))
    return spark.createDataFrame(rows, INGEST_SCHEMA)


def current_table(spark: SparkSession, history_path: str, spec: TableSpec) -> DataFrame:
    """The current table of one history: the latest whole row per business key."""
    history = to_history_layout(read_history(spark, history_path), spec)
    return latest_per_key(history, spec.key, spec.history_name)


def refresh_current(
    spark: SparkSession,
    histories: Mapping[TableSpec, str],
    current_root: str,
) -> DataFrame:
    """Rebuild every current table from its whole history and publish a new version.

    A full recompute: the result depends only on the history.  Each current
    table is partitioned by its winning rows' year/month/day and written to
    ``<current_root>/<spec.name>/v<n>``.
    """
    rows = []
    for spec, path in histories.items():
        current = current_table(spark, path, spec)
        _, count = publish(current, f"{current_root.rstrip('/')}/{spec.name}", PARTITION_COLUMNS)
        rows.append((spec.name, count))
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def read_stored(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """The newest stored version of the current table at ``root``, with the changes streamed since."""
    changes = read_changes(spark, root)
    stored = [read_version(spark, root)] if has_version(spark, root) or not changes else []
    parts = [to_history_layout(part, spec) for part in stored + changes]
    if not changes:
        return parts[0]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    # Each part holds a key at most once, so reducing before the shuffle would
    # drop little and sort whole scan splits; the rows go to their key's task first.
    return latest_per_key(rows.repartition(spec.key), spec.key, spec.history_name)


def read_current(spark: SparkSession, current_root: str, spec: TableSpec, version: int | None = None) -> DataFrame:
    """One current table as it is now, or as its ``version`` was published."""
    root = f"{current_root.rstrip('/')}/{spec.name}"
    return read_stored(spark, root, spec) if version is None else to_history_layout(read_version(spark, root, version), spec)


def build_reports(orders: DataFrame, products: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """The three reports from current orders, products and customers."""
    return {
        "revenue_by_category": revenue_by_category(orders, products),
        "orders_summary_by_status": orders_summary_by_status(orders),
        "top_customers": top_customers(orders, customers),
    }


def publish_reports(spark: SparkSession, current_root: str, reports_root: str) -> DataFrame:
    """Recompute the reports from the current tables; publish each unpartitioned.

    Reports are recomputed whole on each run.  A failed write leaves that
    report's previous version current; the reports are not atomic together.
    """
    tables = {spec.name: read_current(spark, current_root, spec) for spec in (ORDERS, PRODUCTS, CUSTOMERS)}
    reports = build_reports(tables["orders"], tables["products"], tables["customers"])
    rows = []
    for name in REPORTS:
        _, count = publish(reports[name], f"{reports_root.rstrip('/')}/{name}")
        rows.append((name, count))
    return spark.createDataFrame(rows, REPORT_COUNT_SCHEMA)


def read_report(spark: SparkSession, reports_root: str, name: str, version: int | None = None) -> DataFrame:
    """A published report, newest complete version unless ``version`` is given."""
    return read_version(spark, f"{reports_root.rstrip('/')}/{name}", version)
