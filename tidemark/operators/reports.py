"""The three business reports over current orders, products and customers.

Each report aggregates before it joins: orders are first summed per product
or per customer, so the join sees one row per dimension key instead of one
per order, and a product or customer with a huge share of the orders is
collapsed by the map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.shares import share_percent
from tidemark.functions.text import full_name
from tidemark.operators.ranking import dense_rank_desc
from tidemark.session import checkpoint_root

MONEY_SUM = "decimal(22,2)"  # sum of decimal(12,2) amounts
MONEY_MEAN = "decimal(16,6)"  # mean of decimal(12,2) amounts


def revenue_by_category(orders: DataFrame, products: DataFrame, status: str = "completed") -> DataFrame:
    """Revenue, order count and mean order value of ``status`` orders per category.

    The status match is exact (case and white space matter; NULL never
    matches).  Orders whose product is NULL or unknown drop out in the inner
    join.  ``order_count`` counts joined orders including NULL amounts, while
    the mean skips NULL amounts, so it is not always revenue / count.  A NULL
    category is its own group.
    """
    per_product = (
        orders.where(F.col("status") == F.lit(status))
        .groupBy("product_id")
        .agg(
            F.sum("total_amount").alias("__revenue"),
            F.count(F.lit(1)).alias("__orders"),
            F.count("total_amount").alias("__priced"),
        )
    )
    joined = per_product.join(products.select("product_id", "category"), "product_id", "inner")
    summed = joined.groupBy("category").agg(
        F.sum("__revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.sum("__orders").alias("order_count"),
        F.sum("__priced").alias("__priced"),
    )
    # The same division Spark's avg performs on a decimal(22,2) sum and a long count.
    mean = F.try_divide(F.col("total_revenue"), F.col("__priced").cast("decimal(20,0)")).cast(MONEY_MEAN)
    return summed.select(
        "category",
        "total_revenue",
        F.col("order_count").cast("long").alias("order_count"),
        F.when(F.col("__priced") > 0, mean).alias("avg_order_value"),
    )


def orders_summary_by_status(orders: DataFrame) -> DataFrame:
    """Order count, revenue and share of all orders for every status as stored.

    ``pct_of_total`` is a share of the order count, not of revenue, rounded
    half away from zero to 2 places; rounded shares need not add to 100.  The
    grand total is summed over the aggregated groups, one row per distinct
    status, so only those few rows meet in one task.
    """
    per_status = orders.groupBy("status").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total_revenue"),
    )
    total = F.sum("order_count").over(Window.partitionBy())
    return per_status.select(
        "status",
        "order_count",
        "total_revenue",
        share_percent(F.col("order_count"), total).alias("pct_of_total"),
    )


def customer_spend(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Spend and order count per known customer, over orders of every status."""
    spend = orders.groupBy("customer_id").agg(
        F.sum("total_amount").cast(MONEY_SUM).alias("total_spent"),
        F.count(F.lit(1)).alias("order_count"),
    )
    people = customers.select(
        "customer_id", full_name("first_name", "last_name").alias("full_name"), "country"
    )
    return spend.join(people, "customer_id", "inner").select(
        "customer_id", "full_name", "country", "total_spent", "order_count"
    )


def top_customers(orders: DataFrame, customers: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every known customer with orders, dense-ranked by total spend.

    Spend covers all statuses, cancelled and refunded included.  Orders whose
    customer is NULL or unknown drop out before ranking and use up no rank.
    Equal spend shares a rank; NULL spend ranks last.  There is no limit.

    The per-customer rows are checkpointed before ranking, so the history
    they come from is read once although the ranking reads them twice.
    """
    checkpoint_root(orders.sparkSession)
    spend = customer_spend(orders, customers).checkpoint(eager=True)
    ranked = dense_rank_desc(spend, "total_spent", "rank", partitions)
    return ranked.select("customer_id", "full_name", "country", "total_spent", "order_count", "rank")


def missing_keys(orders: DataFrame, dimension: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct ``key`` values referenced by ``orders`` that ``dimension`` lacks, NULL included."""
    referenced = orders.select(key).distinct()
    known = dimension.select(key).where(F.col(key).isNotNull()).distinct()
    return referenced.join(known, key, "left_anti").select(F.col(key).alias(f"__{key}"), F.lit(True).alias(flag))


def orphan_orders(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders that the category or customer report drops, with the reason.

    ``product_missing`` / ``customer_missing`` are true when the key is
    NULL or matches no row of the given dimension table.  The dimensions are
    compared with the distinct keys the orders reference, which the map-side
    aggregation shrinks before any shuffle; only the (usually few) missing
    keys are then joined back to the orders, which AQE broadcasts when their
    measured size allows, so the orders are not shuffled by a customer key
    that may hold a large share of them.  ``orders`` is read three times:
    pass a stored table or a checkpointed DataFrame, not a costly plan.
    """
    missing_products = missing_keys(orders, products, "product_id", "product_missing")
    missing_customers = missing_keys(orders, customers, "customer_id", "customer_missing")
    flagged = (
        orders.select("order_id", "customer_id", "product_id", "status")
        .join(missing_products, F.col("product_id").eqNullSafe(F.col("__product_id")), "left")
        .join(missing_customers, F.col("customer_id").eqNullSafe(F.col("__customer_id")), "left")
        .select(
            "order_id",
            "customer_id",
            "product_id",
            "status",
            F.coalesce("product_missing", F.lit(False)).alias("product_missing"),
            F.coalesce("customer_missing", F.lit(False)).alias("customer_missing"),
        )
    )
    return flagged.where(F.col("product_missing") | F.col("customer_missing"))
