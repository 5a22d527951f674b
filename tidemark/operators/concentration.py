"""How far revenue depends on few customers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.reports import MONEY_SUM
from tidemark.session import checkpoint_root

RUNNING_SUM = "decimal(32,2)"


def revenue_concentration(orders: DataFrame, share: Decimal = Decimal("0.8"), partitions: int | None = None) -> DataFrame:
    """Customers by completed revenue, highest first, with running revenue and who brings the first ``share``.

    Equal revenue ranks by ``customer_id``.  The customer who crosses ``share`` is
    included; ``running_share`` is null where there is no revenue at all.

    No task sorts all customers: they are split into ranges of the ranking, and
    each range adds the sums of those before it, one row per range.
    """
    spark, order = orders.sparkSession, [F.desc("revenue"), F.asc("customer_id")]
    checkpoint_root(spark)
    per_customer = orders.where("status = 'completed' AND customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = per_customer.repartitionByRange(count, *order).withColumn("range", F.spark_partition_id()).checkpoint()

    ranges = placed.groupBy("range").agg(F.count("*").alias("size"), F.sum("revenue").cast(RUNNING_SUM).alias("sum"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"), F.coalesce(F.sum("sum").over(earlier), F.lit(0)).cast(RUNNING_SUM).alias("sum_before"),
                            F.sum("sum").over(Window.partitionBy()).cast(RUNNING_SUM).alias("total"))
    within = Window.partitionBy("range").orderBy(*order)
    summed = placed.withColumn("place", F.row_number().over(within)).withColumn("sum_here", F.sum("revenue").over(within).cast(RUNNING_SUM)).join(F.broadcast(offsets), "range")
    running = (F.col("sum_before") + F.col("sum_here")).cast(RUNNING_SUM)
    return summed.withColumn("running_revenue", running).select(
        "customer_id", "revenue", (F.col("before") + F.col("place")).alias("position"), "running_revenue",
        F.try_divide(F.col("running_revenue").cast("double"), F.col("total").cast("double")).alias("running_share"),
        (F.col("running_revenue") - F.col("revenue") < F.col("total") * F.lit(share)).alias("in_first_80"))
