"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


def bought_together(orders: DataFrame, min_customers: int = 10) -> DataFrame:
    """Every pair of products that at least ``min_customers`` customers bought both of, with its lift.

    Completed orders count, whenever they were placed.  Lift is how much more
    often customers buy both than if they chose products independently.

    Products with fewer buyers can't be in such a pair and go first.  The
    ``min_customers - 1`` customers with the most products, such as a shared guest
    account, would make most of the pairs on their own; together they can't make
    a pair frequent.  So pairs are formed from the baskets of all others, and for
    the pairs found the large baskets are only looked up.
    """
    checkpoint_root(orders.sparkSession)
    bought = orders.where("status = 'completed' AND customer_id IS NOT NULL AND product_id IS NOT NULL").select("customer_id", "product_id").distinct().checkpoint()
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers")).where(F.col("buyers") >= min_customers)
    kept = bought.join(buyers.select("product_id"), "product_id", "left_semi")
    largest = kept.groupBy("customer_id").agg(F.count("*").alias("products")).orderBy(F.desc("products"), "customer_id").limit(min_customers - 1).select("customer_id").checkpoint()

    baskets = kept.join(F.broadcast(largest), "customer_id", "left_anti")
    holding = lambda name: baskets.select("customer_id", F.col("product_id").alias(name))
    pairs = holding("product_a").join(holding("product_b"), "customer_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("both"))
    frequent = pairs.where(F.col("both") >= min_customers - largest.count())

    # At most min_customers - 1 ids per product.
    large = buyers.join(kept.join(F.broadcast(largest), "customer_id").groupBy("product_id").agg(F.collect_set("customer_id").alias("large")), "product_id", "left")
    side = lambda letter: large.toDF(f"product_{letter}", f"{letter}_customers", f"{letter}_large")
    in_both = F.coalesce(F.size(F.array_intersect("a_large", "b_large")), F.lit(0))
    counted = frequent.join(side("a"), "product_a").join(side("b"), "product_b").withColumn("both_customers", F.col("both") + F.when(F.col("a_large").isNull() | F.col("b_large").isNull(), 0).otherwise(in_both))
    everyone = bought.agg(F.count_distinct("customer_id")).first()[0]
    lift = F.col("both_customers").cast("double") * everyone / (F.col("a_customers").cast("double") * F.col("b_customers"))
    return counted.where(F.col("both_customers") >= min_customers).select("product_a", "product_b", "both_customers", "a_customers", "b_customers", lift.alias("lift"))
