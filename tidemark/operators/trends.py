"""Revenue by every combination of labels, time until orders move on, and unusual days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_day
from tidemark.operators.reports import MONEY_SUM
from tidemark.operators.summaries import completed_with_category
from tidemark.tables import TIMESTAMP_COLUMN

SUBTOTAL_COLUMNS = ("category", "status", "country", "order_month")


def revenue_subtotals(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Order count and revenue for every subset of category, status, country and month.

    Every order counts once in each subset; a product or customer that is unknown
    gives a null label.  ``grouped_by`` names the subset's columns, so a subtotal is
    told apart from a null label.

    Orders are summed per product, customer, status and month before the joins,
    and per combination of labels before the subsets, so the 16 groupings work on
    few rows.
    """
    month = F.trunc(utc_day(F.col("order_date")), "month").alias("order_month")
    sums = [F.sum("order_count").alias("order_count"), F.sum("revenue").cast(MONEY_SUM).alias("revenue")]
    per_key = orders.groupBy("product_id", "customer_id", "status", month).agg(F.count("*").alias("order_count"), F.sum("total_amount").cast(MONEY_SUM).alias("revenue"))
    labels = per_key.join(products.select("product_id", "category"), "product_id", "left").groupBy("category", "customer_id", "status", "order_month").agg(*sums).join(
        customers.select("customer_id", "country"), "customer_id", "left").groupBy(*SUBTOTAL_COLUMNS).agg(*sums)
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in SUBTOTAL_COLUMNS]).alias("grouped_by")
    return labels.cube(*SUBTOTAL_COLUMNS).agg(named, *sums).select("grouped_by", *SUBTOTAL_COLUMNS, "order_count", "revenue")


def pending_duration(history: DataFrame) -> DataFrame:
    """Share of orders still pending at each age in days, estimated from snapshots (Kaplan-Meier with delayed entry).

    An order is watched from the first snapshot that shows it pending to the next
    one that doesn't, or to its latest snapshot if it is still open; so open
    orders count for as long as they were seen.  Ages count from the earliest
    order date among the snapshots.

    Columns: ``age_days`` at which orders left, ``at_risk`` (watched at that age),
    ``left_pending`` and ``still_pending``.
    """
    pending, at = F.coalesce(F.col("status") == "pending", F.lit(False)), F.unix_micros(TIMESTAMP_COLUMN)
    per_order = history.where(F.col(TIMESTAMP_COLUMN).isNotNull()).groupBy("order_id").agg(
        F.min(F.unix_micros("order_date")).alias("placed"), F.min(F.when(pending, at)).alias("seen"), F.max(at).alias("last"), F.collect_set(F.when(~pending, at)).alias("others"))
    left = F.array_min(F.filter("others", lambda t: t > F.col("seen")))
    age = lambda instant: F.floor((instant - F.col("placed")) / 86_400_000_000).cast("int")
    watched = per_order.where("placed IS NOT NULL AND seen IS NOT NULL").withColumn("left", left).select(
        age(F.col("seen")).alias("first_age"), age(F.coalesce("left", "last")).alias("last_age"), F.col("left").isNotNull().cast("int").alias("gone"))

    changes = F.explode(F.array(F.struct(F.col("first_age").alias("age_days"), F.lit(1).alias("entered"), F.lit(0).alias("ended"), F.lit(0).alias("gone")),
                                F.struct(F.col("last_age").alias("age_days"), F.lit(0).alias("entered"), F.lit(1).alias("ended"), F.col("gone"))))
    # From here on there is one row per age in days.
    ages = watched.select(changes.alias("c")).groupBy("c.age_days").agg(F.sum("c.entered").alias("entered"), F.sum("c.ended").alias("ended"), F.sum("c.gone").alias("left_pending"))
    up_to, before = Window.orderBy("age_days"), Window.orderBy("age_days").rowsBetween(Window.unboundedPreceding, -1)
    at_risk = F.sum("entered").over(up_to) - F.coalesce(F.sum("ended").over(before), F.lit(0))
    left_at = ages.withColumn("at_risk", at_risk).where("left_pending > 0")
    return left_at.select("age_days", "at_risk", "left_pending", F.product(1 - F.col("left_pending") / F.col("at_risk")).over(up_to).alias("still_pending"))


def unusual_revenue_days(orders: DataFrame, products: DataFrame, limit: float = 5.0) -> DataFrame:
    """Days on which a category's completed revenue was far from usual for the weekday.

    Usual is the median over all such weekdays from the first to the last order of
    any category; days without orders count as zero.  A day is reported if it
    differs by more than ``limit`` times the median difference, ``deviation`` being
    that multiple.  Medians are not moved by the very days they should reveal.
    """
    daily = completed_with_category(orders, products).groupBy("category", "day").agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
    everywhere = Window.partitionBy()
    # One row per category.
    spans = daily.groupBy("category").agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        "category", F.min("first").over(everywhere).alias("first"), F.max("last").over(everywhere).alias("last")).select("category", F.explode(F.sequence("first", "last")).alias("day"))
    known = daily.toDF("known_category", "known_day", "revenue")
    filled = spans.join(known, F.col("category").eqNullSafe(F.col("known_category")) & (F.col("day") == F.col("known_day")), "left").select(
        "category", "day", F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"))
    same_weekday = Window.partitionBy("category", F.dayofweek("day"))
    apart = filled.withColumn("usual_revenue", F.median("revenue").over(same_weekday).cast("double")).withColumn("difference", F.col("revenue") - F.col("usual_revenue"))
    spread = apart.withColumn("spread", F.median(F.abs("difference")).over(same_weekday))
    return spread.where((F.col("spread") > 0) & (F.abs("difference") > limit * F.col("spread"))).select(
        "category", "day", "revenue", "usual_revenue", (F.col("difference") / F.col("spread")).alias("deviation"))
