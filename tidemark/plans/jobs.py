"""Jobs over a folder of Parquet tables, one ``<folder>/<table>.parquet`` per table.

The folder holds the shop's operational tables (``shop_customers``,
``shop_products``, ``shop_orders``) and their append-only histories
(``bronze_customers``, ``bronze_products``, ``bronze_orders``).  Each job takes
``(spark, folder)`` and returns a DataFrame; jobs that publish tables write
them into a new folder under the session's ``spark.checkpoint.dir``.

Parameters beyond the folder are keyword arguments whose defaults fit the
shop's history as it stands: the as-of instant falls between the first run
of 2026-12-08 and its retry, and the daily run is the extraction of
2026-12-15.  Pass other values to ask about other instants or runs.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.lineage import Run
from tidemark.operators.audit import deleted_keys as deleted_keys_of
from tidemark.operators.audit import history_batch_counts as batch_counts_of
from tidemark.operators.baskets import bought_together as products_bought_together
from tidemark.operators.checks import column_drift, differences, newest_snapshot, with_reasons
from tidemark.operators.concentration import revenue_concentration as concentration_of
from tidemark.operators.generate import generate_orders as generate_orders_from
from tidemark.operators.latest import latest_as_of, latest_per_key
from tidemark.operators.preview import preview_latest
from tidemark.operators.reports import orders_summary_by_status as status_summary
from tidemark.operators.reports import orphan_orders as orphans_of
from tidemark.operators.reports import revenue_by_category as category_revenue
from tidemark.operators.reports import top_customers as ranked_customers
from tidemark.operators.stamp import stamp
from tidemark.operators.summaries import buyers_in_spans, daily_buyers, monthly_values, value_percentiles
from tidemark.operators.trends import pending_duration as pending_duration_of
from tidemark.operators.trends import revenue_subtotals as subtotals_of
from tidemark.operators.trends import unusual_revenue_days as unusual_days_of
from tidemark.plans.backfill import publish_status_versions, read_status_versions
from tidemark.plans.customer_versions import top_customers_history
from tidemark.plans.history_audits import attribute_changes
from tidemark.plans.history_audits import status_transitions as transitions_of
from tidemark.plans.layers import publish_reports as publish_reports_from
from tidemark.plans.layers import refresh_current as refresh_current_from
from tidemark.plans.layers import to_history_layout
from tidemark.plans.order_reports import customer_cohorts as cohorts_of
from tidemark.plans.order_reports import order_facts as facts_of
from tidemark.plans.order_reports import revenue_change_causes as change_causes
from tidemark.plans.versions_report import revenue_by_category_history
from tidemark.session import checkpoint_root, work_dir
from tidemark.sources.history import absent_columns, read_history
from tidemark.sources.storage import parquet_table_path
from tidemark.sources.versions import publish, read_version
from tidemark.tables import CUSTOMERS, ORDERS, PRODUCTS, TABLES, TIMESTAMP_COLUMN, TableSpec

# The instant between the first run of 2026-12-08 and its retry in the shop's history.
AS_OF = dt.datetime(2026, 12, 8, 2, 5, tzinfo=dt.timezone.utc)
# The run that extracts the shop tables on 2026-12-15.
DAILY_RUN = Run("run-2026-12-15", dt.datetime(2026, 12, 15, 2, 0, tzinfo=dt.timezone.utc))
# The last whole day before that run.
LAST_DAY = dt.date(2026, 12, 14)
# End of the order-date window of generated orders.
GENERATE_END = dt.datetime(2026, 12, 15, tzinfo=dt.timezone.utc)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(parquet_table_path(folder, name))


def history(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """A history table with its file schemas merged, in history column order."""
    return to_history_layout(read_history(spark, parquet_table_path(folder, spec.history_name)), spec)


def current(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    return latest_per_key(history(spark, folder, spec), spec.key, spec.history_name)


def current_as_of(spark: SparkSession, folder: str, spec: TableSpec, instant=AS_OF) -> DataFrame:
    return latest_as_of(history(spark, folder, spec), spec.key, instant, spec.history_name)


# Current tables -------------------------------------------------------------

def latest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers: the most recently ingested row per customer_id."""
    return current(spark, folder, CUSTOMERS)


def latest_products(spark: SparkSession, folder: str) -> DataFrame:
    """Current products: the most recently ingested row per product_id."""
    return current(spark, folder, PRODUCTS)


def latest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders: the most recently ingested row per order_id."""
    return current(spark, folder, ORDERS)


def latest_customers_as_of(spark: SparkSession, folder: str, instant=AS_OF) -> DataFrame:
    """Current customers as they stood at ``instant``."""
    return current_as_of(spark, folder, CUSTOMERS, instant)


def latest_products_as_of(spark: SparkSession, folder: str, instant=AS_OF) -> DataFrame:
    """Current products as they stood at ``instant``."""
    return current_as_of(spark, folder, PRODUCTS, instant)


def latest_orders_as_of(spark: SparkSession, folder: str, instant=AS_OF) -> DataFrame:
    """Current orders as they stood at ``instant``."""
    return current_as_of(spark, folder, ORDERS, instant)


# Reports --------------------------------------------------------------------

def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Completed-order revenue per category over the current tables."""
    return category_revenue(current(spark, folder, ORDERS), current(spark, folder, PRODUCTS))


def orders_summary_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and order share per status over the current orders."""
    return status_summary(current(spark, folder, ORDERS))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers ranked by spend over the current tables."""
    return ranked_customers(current(spark, folder, ORDERS), current(spark, folder, CUSTOMERS))


def revenue_by_category_source(spark: SparkSession, folder: str) -> DataFrame:
    """Completed-order revenue per category straight from the source tables."""
    return category_revenue(table(spark, folder, ORDERS.source_name), table(spark, folder, PRODUCTS.source_name))


def orders_summary_by_status_source(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and order share per status straight from the source orders."""
    return status_summary(table(spark, folder, ORDERS.source_name))


def top_customers_source(spark: SparkSession, folder: str) -> DataFrame:
    """Customers ranked by spend straight from the source tables."""
    return ranked_customers(table(spark, folder, ORDERS.source_name), table(spark, folder, CUSTOMERS.source_name))


def revenue_by_category_as_of(spark: SparkSession, folder: str, instant=AS_OF) -> DataFrame:
    """Completed-order revenue per category as it stood at ``instant``."""
    return category_revenue(current_as_of(spark, folder, ORDERS, instant), current_as_of(spark, folder, PRODUCTS, instant))


def orders_summary_by_status_as_of(spark: SparkSession, folder: str, instant=AS_OF) -> DataFrame:
    """Orders, revenue and order share per status as they stood at ``instant``."""
    return status_summary(current_as_of(spark, folder, ORDERS, instant))


def top_customers_as_of(spark: SparkSession, folder: str, instant=AS_OF) -> DataFrame:
    """Customers ranked by spend as they stood at ``instant``."""
    return ranked_customers(current_as_of(spark, folder, ORDERS, instant), current_as_of(spark, folder, CUSTOMERS, instant))


def revenue_by_category_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The category report as it stood after each run of the histories."""
    return revenue_by_category_history(history(spark, folder, ORDERS), history(spark, folder, PRODUCTS))


def top_customers_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The customer ranking as it stood after each run, with each customer's previous rank."""
    return top_customers_history(history(spark, folder, ORDERS), history(spark, folder, CUSTOMERS))


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders whose product or customer has no current row.

    The orders are read by three branches of the plan, so their current rows
    (four columns) are checkpointed once instead of deduplicating the history
    three times.
    """
    checkpoint_root(spark)
    orders = current(spark, folder, ORDERS).select("order_id", "customer_id", "product_id", "status")
    return orphans_of(orders.checkpoint(eager=True), current(spark, folder, PRODUCTS), current(spark, folder, CUSTOMERS))


# Lineage and audits ---------------------------------------------------------

def stamp_batch(spark: SparkSession, folder: str, run: Run = DAILY_RUN) -> DataFrame:
    """The source orders stamped with ``run``'s lineage."""
    return stamp(table(spark, folder, ORDERS.source_name), run)


def validate_history_columns(spark: SparkSession, folder: str, raise_on_missing: bool = True) -> DataFrame:
    """Required key and timestamp columns missing from each history table.

    Only file footers are read, and no Spark job starts.  With ``raise_on_missing`` a table lacking a
    column raises ``RuntimeError`` naming it and its sorted missing columns.
    """
    rows = []
    for spec in TABLES:
        missing = absent_columns(spark, parquet_table_path(folder, spec.history_name), [spec.key, TIMESTAMP_COLUMN])
        if missing and raise_on_missing:
            raise RuntimeError(f"{spec.history_name} is missing required columns: {missing}")
        rows.append((spec.history_name, missing))
    return spark.createDataFrame(rows, "table_name string, missing_columns array<string>")


def history_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct keys per table and ingested batch of the histories."""
    return batch_counts_of({spec: history(spark, folder, spec) for spec in TABLES})


def deleted_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per history table, the keys its newest snapshot lacks and the batch that last held them."""
    parts = [deleted_keys_of(history(spark, folder, spec), spec) for spec in TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often order statuses changed from one value to another between snapshots."""
    return transitions_of(history(spark, folder, ORDERS))


def customer_history_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customer snapshots whose name, email or country differ from the previous snapshot."""
    return attribute_changes(history(spark, folder, CUSTOMERS), CUSTOMERS)


def preview_stage(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` current orders by order_id."""
    return preview_latest(history(spark, folder, ORDERS), ORDERS.key, n, ORDERS.history_name)


def generate_orders(spark: SparkSession, folder: str, n: int = 500, seed: int = 0, end=GENERATE_END) -> DataFrame:
    """Seeded orders over the source customers and products."""
    return generate_orders_from(table(spark, folder, CUSTOMERS.source_name), table(spark, folder, PRODUCTS.source_name),
                                n, seed, end)


# Reports over time and checks ------------------------------------------------

EXPLAINED = (AS_OF, dt.datetime(2026, 12, 14, 0, 5, tzinfo=dt.timezone.utc))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Retention of customers by the month of their first order."""
    return cohorts_of(current(spark, folder, ORDERS))


def order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders with their product's and customer's attributes as of the order."""
    orders = current(spark, folder, ORDERS).select(*ORDERS.columns)
    return facts_of(orders, history(spark, folder, PRODUCTS), history(spark, folder, CUSTOMERS))


def revenue_change_causes(spark: SparkSession, folder: str, between=EXPLAINED) -> DataFrame:
    """Why each category's revenue changed between two instants."""
    states = [latest_as_of(history(spark, folder, spec), spec.key, instant, spec.history_name) for instant in between for spec in (ORDERS, PRODUCTS)]
    return change_causes(*states)


def quarantine_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Publish orders fit for reports and, separately, the others with their reasons; return status and reasons of all."""
    root = work_dir(spark, "quarantine_orders")
    checkpoint_root(spark)
    orders = current(spark, folder, ORDERS).checkpoint()
    checked = with_reasons(orders, current(spark, folder, PRODUCTS), current(spark, folder, CUSTOMERS)).checkpoint()
    fit = F.size("reasons") == 0
    publish(checked.where(fit).withColumn("status", F.col("clean_status")).drop("clean_status", "reasons"), f"{root}/silver/accepted_orders")
    publish(checked.where(~fit).drop("clean_status"), f"{root}/silver/quarantined_orders")
    return checked.select(ORDERS.key, F.col("clean_status").alias("status"), "reasons")


def reconcile_source(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, products and orders that the lake lacks, holds outdated or still has after their deletion."""
    return reduce(DataFrame.unionByName, [differences(table(spark, folder, spec.source_name), current(spark, folder, spec), spec) for spec in TABLES])


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by completed revenue with running shares, and who brings the first 80 %."""
    return concentration_of(current(spark, folder, ORDERS))


def revenue_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue with all subtotals by category, status, country and month."""
    return subtotals_of(*[current(spark, folder, spec) for spec in (ORDERS, PRODUCTS, CUSTOMERS)])


def pending_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of orders still pending at each age, open orders included."""
    return pending_duration_of(history(spark, folder, ORDERS))


def unusual_revenue_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a category's revenue was far from usual for that weekday."""
    return unusual_days_of(current(spark, folder, ORDERS), current(spark, folder, PRODUCTS))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that at least 10 customers bought both of."""
    return products_bought_together(current(spark, folder, ORDERS))


def buyers_by_category(spark: SparkSession, folder: str, last_day: dt.date = LAST_DAY, spans=(7, 30, 90, 365)) -> DataFrame:
    """Store one summary of buyers per category and day; answer spans of days from the summaries alone."""
    path = f"{work_dir(spark, 'buyers_by_category')}/gold/daily_buyers"
    publish(daily_buyers(current(spark, folder, ORDERS), current(spark, folder, PRODUCTS)), path)
    return buyers_in_spans(read_version(spark, path), last_day, spans)


def order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Store one summary of order values per category and month; derive months and years from the summaries alone."""
    path = f"{work_dir(spark, 'order_value_percentiles')}/gold/monthly_values"
    publish(monthly_values(current(spark, folder, ORDERS), current(spark, folder, PRODUCTS)), path)
    return value_percentiles(read_version(spark, path))


def source_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How every source column differs from the newest stored snapshot, to notice a broken extraction before it is stored."""
    parts = [column_drift(newest_snapshot(history(spark, folder, spec), spec), table(spark, folder, spec.source_name), spec) for spec in TABLES]
    return reduce(DataFrame.unionByName, parts)


# Publishing jobs ------------------------------------------------------------

def refresh_current(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and publish the three current tables from the histories in ``folder``."""
    root = work_dir(spark, "refresh_current")
    histories = {spec: parquet_table_path(folder, spec.history_name) for spec in TABLES}
    return refresh_current_from(spark, histories, f"{root}/silver")


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the current tables, then publish the three reports from them."""
    root = work_dir(spark, "publish_reports")
    histories = {spec: parquet_table_path(folder, spec.history_name) for spec in TABLES}
    refresh_current_from(spark, histories, f"{root}/silver")
    return publish_reports_from(spark, f"{root}/silver", f"{root}/gold")


def status_summary_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the status summary after every order batch as versions 0, 1, ...; read them back."""
    root = work_dir(spark, "status_summary_versions")
    report = f"{root}/gold/orders_summary_by_status"
    numbers = publish_status_versions(spark, history(spark, folder, ORDERS), report)
    return read_status_versions(spark, report, numbers)

