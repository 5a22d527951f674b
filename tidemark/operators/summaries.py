"""Small mergeable summaries of completed orders: distinct buyers per day, order values per month.

A summary table answers questions about any span by merging a few sketches,
without reading orders again.  Quantile summaries need Spark 4.1.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_day

#: 2**14 registers: counts are off by about 0.8 %, beyond 5 % practically never.
_COUNT_BITS = 14
#: Quantile sketches of this size are off by about 0.3 % in rank.
_QUANTILE_SIZE = 1_000


def completed_with_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Completed orders that have a date and a known product, with the product's ``category``."""
    kept = orders.where("status = 'completed' AND order_date IS NOT NULL").select("product_id", "customer_id", "total_amount", utc_day(F.col("order_date")).alias("day"))
    return kept.join(products.select("product_id", "category"), "product_id")


def daily_buyers(orders: DataFrame, products: DataFrame) -> DataFrame:
    """``category``, ``day`` and a sketch of the customers who bought on it."""
    rows = completed_with_category(orders, products).where("customer_id IS NOT NULL")
    return rows.groupBy("category", "day").agg(F.hll_sketch_agg("customer_id", _COUNT_BITS).alias("customers"))


def buyers_in_spans(daily: DataFrame, last_day: dt.date, spans: Sequence[int]) -> DataFrame:
    """Estimated distinct buyers per category in the ``span_days`` days up to ``last_day``, from ``daily_buyers`` summaries."""
    held = F.filter(F.lit(list(spans)), lambda days: (F.col("day") > F.date_sub(F.lit(last_day), days)) & (F.col("day") <= F.lit(last_day)))
    rows = daily.select("category", "customers", F.explode(held).alias("span_days"))
    return rows.groupBy("category", "span_days").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("buyers"))


def monthly_values(orders: DataFrame, products: DataFrame) -> DataFrame:
    """``category``, ``month``, its ``order_count`` and a sketch of their amounts in cents."""
    rows = completed_with_category(orders, products).where("total_amount IS NOT NULL")
    return rows.groupBy("category", F.trunc("day", "month").alias("month")).agg(
        F.count("*").alias("order_count"), F.kll_sketch_agg_bigint((F.col("total_amount") * 100).cast("bigint"), F.lit(_QUANTILE_SIZE)).alias("amounts"))


def value_percentiles(monthly: DataFrame) -> DataFrame:
    """Median and 95th percentile of order values per category, month and year, from ``monthly_values`` summaries."""
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("month", p).alias("period_start")) for p in ("month", "year")]))
    merged = monthly.withColumn("p", periods).groupBy("category", "p.period", "p.period_start").agg(
        F.sum("order_count").alias("order_count"), F.kll_merge_agg_bigint("amounts", F.lit(_QUANTILE_SIZE)).alias("amounts"))
    at = lambda share: (F.kll_sketch_get_quantile_bigint("amounts", F.lit(share)).cast("decimal(12,0)") / 100).cast("decimal(12,2)")
    return merged.select("category", "period", "period_start", "order_count", at(0.5).alias("median_value"), at(0.95).alias("p95_value"))
