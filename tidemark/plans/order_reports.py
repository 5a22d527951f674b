"""Reports that follow orders over time: retention, facts as of the order, causes of revenue changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_day
from tidemark.operators.reports import MONEY_SUM
from tidemark.tables import CUSTOMERS, PARTITION_COLUMNS, PRODUCTS, RUN_COLUMN, TIMESTAMP_COLUMN, TableSpec

_EARLIEST = -(1 << 63)


def utc_month(instant: Column) -> Column:
    """First day of the UTC month of an instant, whatever the session's time zone."""
    return F.trunc(utc_day(instant), "month")


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Retention per month of first order: who orders again in each later month, and for how much.

    ``orders`` has one row per order.  Orders are summed per customer and month first, so a customer with
    very many orders is a few rows afterwards.
    """
    monthly = orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL").groupBy("customer_id", utc_month(F.col("order_date")).alias("month")).agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("spent"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    numbered = monthly.withColumn("cohort_month", cohort).withColumn("month_number", F.months_between("month", "cohort_month").cast("int"))
    counted = numbered.groupBy("cohort_month", "month_number").agg(
        F.count("*").alias("active_customers"), F.sum("orders").alias("order_count"), F.sum("spent").cast(MONEY_SUM).alias("total_spent"))
    # Every customer of a cohort is active in its month 0.
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).select(
        "cohort_month", "month_number", "cohort_size", "active_customers", "order_count", "total_spent", (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def attribute_periods(history: DataFrame, spec: TableSpec, columns: list[str]) -> DataFrame:
    """Every state of a key's ``columns`` with the time it held, in microseconds: from ``__since`` until before ``__until``.

    Snapshots that repeat the state before them are left out, so a key has as many
    rows as its attributes had changes, however often it was extracted.
    """
    batch = [TIMESTAMP_COLUMN, RUN_COLUMN, *PARTITION_COLUMNS]
    rows = history.select(F.col(spec.key).alias("__key"), *batch, *columns).where("__key IS NOT NULL").dropDuplicates(["__key", *batch])
    order = Window.partitionBy("__key").orderBy(*[F.col(c).asc_nulls_first() for c in batch])
    since, state = F.coalesce(F.unix_micros(TIMESTAMP_COLUMN), F.lit(_EARLIEST)), F.struct(*columns)
    # The state before a key's first row is null, which no struct equals.
    changes = rows.withColumn("__first", F.row_number().over(order) == 1).withColumn("__same", F.lag(state).over(order).eqNullSafe(state)).where(~F.col("__same"))
    return changes.select("__key", *columns, "__first", since.alias("__since"), F.lead(since).over(order).alias("__until"))


def _as_ordered(orders: DataFrame, history: DataFrame, spec: TableSpec, columns: list[str]) -> DataFrame:
    """``orders`` with ``columns`` of the row their key had when the order was placed; the key's first row if it had none."""
    periods = attribute_periods(history, spec, columns)
    placed = F.unix_micros("order_date")
    since = F.when(F.col("__first"), F.lit(_EARLIEST)).otherwise(F.col("__since"))
    held = F.when(placed.isNull(), F.col("__first")).otherwise((since <= placed) & (F.col("__until").isNull() | (placed < F.col("__until"))))
    return orders.join(periods, (F.col(spec.key) == F.col("__key")) & held, "left").drop("__key", "__first", "__since", "__until")


def order_facts(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order with its product's category and price and its customer's country as they were at ``order_date``.

    ``products`` and ``customers`` are histories.  A key's periods don't overlap, so the
    join on key and period adds no rows; later changes never alter earlier orders.
    """
    return _as_ordered(_as_ordered(orders, products, PRODUCTS, ["category", "price"]), customers, CUSTOMERS, ["country"])


def revenue_change_causes(orders_before: DataFrame, products_before: DataFrame, orders_after: DataFrame, products_after: DataFrame) -> DataFrame:
    """Change of each category's completed revenue between two states, by cause.

    Per order the cause is 'new' (absent before), 'status' (completed in only
    one state), 'category' (its product's category or presence differs) or
    'amount'.  The changes of a category add up to its report's change.
    """
    def state(orders: DataFrame, products: DataFrame, prefix: str) -> DataFrame:
        known = products.select(F.col("product_id").alias("__product"), F.struct("category").alias("label"))
        done = F.coalesce(F.col("status") == "completed", F.lit(False))
        return orders.join(known, F.col("product_id") == F.col("__product"), "left").select(F.col("order_id"), F.struct(
            done.alias("done"), F.col("label"), F.when(done & F.col("label").isNotNull(), F.coalesce("total_amount", F.lit(0))).cast(MONEY_SUM).alias("added")).alias(prefix))

    both = state(orders_after, products_after, "after").join(state(orders_before, products_before, "before"), "order_id", "left")
    cause = (F.when(F.col("before").isNull(), "new").when(F.col("before.done") != F.col("after.done"), "status")
             .when(~F.col("before.label").eqNullSafe(F.col("after.label")), "category").otherwise("amount"))
    change = lambda name, sign: F.struct(F.col(f"{name}.label.category").alias("category"), (F.col(f"{name}.added") * sign).cast(MONEY_SUM).alias("change"))
    parts = both.select("order_id", cause.alias("cause"), F.explode(F.array(change("after", 1), change("before", -1))).alias("c")).where("c.change IS NOT NULL")
    per_order = parts.groupBy("order_id", "cause", "c.category").agg(F.sum("c.change").alias("change")).where("change != 0")
    return per_order.groupBy("category", "cause").agg(F.count("*").alias("order_count"), F.sum("change").cast(MONEY_SUM).alias("revenue_change"))
