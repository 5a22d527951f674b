"""The category report as it stood after every run, in one distributed pass.

Each snapshot of an order or product is valid from its run's version until
the next snapshot of the same key (a key absent from later runs keeps its
last row).  The report after version ``v`` joins the orders valid at ``v``
with the products valid at ``v``.  Instead of one join per version:

1. completed orders become +/- changes per (product, version), summed with
   map-side combining, so a product with a large share of the orders costs
   one row per version;
2. each product's running order totals and its category history are merged
   on one timeline per product (at most two rows per version and product);
3. every change of a product's (category, totals) moves its totals from the
   old category to the new one; summing those moves per (category, version)
   and accumulating over versions gives every report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.latest import latest_per_key, require_columns
from tidemark.operators.reports import MONEY_MEAN, MONEY_SUM
from tidemark.plans.backfill import publish_versions
from tidemark.tables import ORDERS, PARTITION_COLUMNS, PRODUCTS, RUN_COLUMN, TIMESTAMP_COLUMN, TableSpec


def run_versions(*histories: DataFrame) -> DataFrame:
    """Runs numbered from 0 by their first ingestion instant; the unstamped legacy batch first."""
    runs = reduce(DataFrame.unionByName, [h.select(RUN_COLUMN, TIMESTAMP_COLUMN) for h in histories])
    firsts = runs.groupBy(RUN_COLUMN).agg(F.min(TIMESTAMP_COLUMN).alias("__first"))
    order = Window.orderBy(F.col("__first").asc_nulls_first(), F.col(RUN_COLUMN).asc_nulls_first())
    return firsts.select(RUN_COLUMN, (F.row_number().over(order) - 1).cast("int").alias("version"))


def collected_run_versions(*histories: DataFrame) -> tuple[DataFrame, int]:
    """``run_versions`` brought to the driver once (one row per run) and broadcast back.

    Returns the table and its number of runs.
    """
    spark = histories[0].sparkSession
    rows = run_versions(*histories).collect()
    versions = spark.createDataFrame([(r[RUN_COLUMN], r["version"]) for r in rows], f"{RUN_COLUMN} string, version int")
    return F.broadcast(versions), len(rows)


def _validity(history: DataFrame, spec: TableSpec, versions: DataFrame, last: int, columns: list[str]) -> DataFrame:
    """Per key and version holding it: the key's current ``columns`` then, valid until ``__until``.

    The current row at a version is the most recent (by ingestion instant,
    run id, day) among the key's rows of that version and all earlier ones,
    so a late row with an older instant never displaces a newer one.
    """
    require_columns(history, [spec.key, TIMESTAMP_COLUMN], spec.history_name)
    lookup = versions.select(F.col(RUN_COLUMN).alias("__run"), F.col("version"))
    # One row per key and run is left before anything is gathered by key.
    per_run = latest_per_key(history, [spec.key, RUN_COLUMN], spec.history_name)
    rows = per_run.join(lookup, F.col(RUN_COLUMN).eqNullSafe(F.col("__run"))).drop("__run")
    by_key = Window.partitionBy(spec.key).orderBy("version")
    # Struct comparison puts NULL below every value, field by field, as recency requires.
    recency = F.struct(*[F.col(c) for c in (TIMESTAMP_COLUMN, RUN_COLUMN, *PARTITION_COLUMNS)])
    best = F.max(F.struct(recency.alias("r"), F.struct(*columns).alias("row"))).over(
        by_key.rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.select(
        spec.key,
        "version",
        best.alias("__best"),
        F.coalesce(F.lead("version").over(by_key), F.lit(last + 1)).alias("__until"),
    ).select(spec.key, "version", "__best.row.*", "__until")


def revenue_by_category_history(orders: DataFrame, products: DataFrame, status: str = "completed") -> DataFrame:
    """``revenue_by_category`` after every run, keyed by (version, category)."""
    versions, runs = collected_run_versions(orders, products)
    last = runs - 1
    if last < 0:
        return orders.sparkSession.createDataFrame([], SCHEMA)

    # 1. Order totals per product change only at versions where an order enters or leaves.
    sold = _validity(orders, ORDERS, versions, last, ["status", "product_id", "total_amount"]).where(
        (F.col("status") == F.lit(status)) & F.col("product_id").isNotNull()
    )
    amount = F.col("total_amount").cast(MONEY_SUM)
    priced = F.col("total_amount").isNotNull().cast("long")
    moves = sold.select(
        "product_id",
        F.explode(F.array(
            F.struct(F.col("version").alias("at"), amount.alias("rev"), F.lit(1).cast("long").alias("n"), priced.alias("k")),
            F.struct(F.col("__until").alias("at"), (-amount).alias("rev"), F.lit(-1).cast("long").alias("n"), (-priced).alias("k")),
        )).alias("m"),
    ).select("product_id", "m.*").where(F.col("at") <= last)
    per_product = moves.groupBy("product_id", "at").agg(
        F.sum("rev").alias("rev"), F.sum("n").alias("n"), F.sum("k").alias("k")
    )
    upto = Window.partitionBy("product_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    totals = per_product.select(
        "product_id",
        "at",
        F.struct(
            F.sum(F.coalesce("rev", F.lit(0).cast(MONEY_SUM))).over(upto).alias("rev"),
            F.sum("n").over(upto).alias("n"),
            F.sum("k").over(upto).alias("k"),
        ).alias("totals"),
        F.lit(None).cast("struct<category:string>").alias("label"),
    )

    # 2. Category history per product; a struct keeps a NULL category distinct from "no row yet".
    labels = _validity(products, PRODUCTS, versions, last, ["category"]).select(
        "product_id",
        F.col("version").alias("at"),
        F.lit(None).cast(totals.schema["totals"].dataType).alias("totals"),
        F.struct(F.col("category")).alias("label"),
    ).where(F.col("product_id").isNotNull())
    points = totals.unionByName(labels).groupBy("product_id", "at").agg(
        F.max("totals").alias("totals"), F.max("label").alias("label")
    )
    timeline = Window.partitionBy("product_id").orderBy("at")
    known = timeline.rowsBetween(Window.unboundedPreceding, 0)
    states = points.select(
        "product_id",
        "at",
        F.last("totals", ignorenulls=True).over(known).alias("totals"),
        F.last("label", ignorenulls=True).over(known).alias("label"),
    ).withColumn("share", F.when(F.col("totals").isNotNull() & F.col("label").isNotNull(),
                                 F.struct(F.col("label.category").alias("category"), F.col("totals.rev").alias("rev"),
                                          F.col("totals.n").alias("n"), F.col("totals.k").alias("k"))))

    # 3. Each change moves a product's totals from its old category to its new one.
    shifted = states.select("at", "share", F.lag("share").over(timeline).alias("before"))
    flows = shifted.select(
        "at",
        F.explode(F.array(
            F.struct(F.col("share.category").alias("category"), F.col("share.rev").alias("rev"),
                     F.col("share.n").alias("n"), F.col("share.k").alias("k"), F.col("share").isNotNull().alias("keep")),
            F.struct(F.col("before.category").alias("category"), (-F.col("before.rev")).alias("rev"),
                     (-F.col("before.n")).alias("n"), (-F.col("before.k")).alias("k"), F.col("before").isNotNull().alias("keep")),
        )).alias("f"),
    ).where("f.keep").select("at", "f.category", "f.rev", "f.n", "f.k")
    per_category = flows.groupBy("category", "at").agg(F.sum("rev").alias("rev"), F.sum("n").alias("n"), F.sum("k").alias("k"))

    first_seen = per_category.groupBy("category").agg(F.min("at").alias("__first"))
    grid = first_seen.select("category", F.explode(F.sequence("__first", F.lit(last))).alias("version"))
    cells = per_category.select(F.col("category").alias("__category"), F.col("at").alias("__at"), "rev", "n", "k")
    same = F.col("category").eqNullSafe(F.col("__category")) & (F.col("version") == F.col("__at"))
    running = Window.partitionBy("category").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(cells, same, "left").select(
        "version",
        "category",
        F.sum(F.coalesce("rev", F.lit(0).cast(MONEY_SUM))).over(running).cast(MONEY_SUM).alias("__revenue"),
        F.sum(F.coalesce("n", F.lit(0))).over(running).alias("order_count"),
        F.sum(F.coalesce("k", F.lit(0))).over(running).alias("__priced"),
    ).where(F.col("order_count") > 0)
    mean = F.try_divide(F.col("__revenue"), F.col("__priced").cast("decimal(20,0)")).cast(MONEY_MEAN)
    return filled.join(versions, "version").select(
        F.col("version").cast("int").alias("version"),
        RUN_COLUMN,
        "category",
        F.when(F.col("__priced") > 0, F.col("__revenue")).alias("total_revenue"),
        F.col("order_count").cast("long").alias("order_count"),
        F.when(F.col("__priced") > 0, mean).alias("avg_order_value"),
    )


SCHEMA = ("version int, run_id string, category string, total_revenue decimal(22,2), "
          "order_count bigint, avg_order_value decimal(16,6)")


def publish_category_versions(orders: DataFrame, products: DataFrame, report_root: str) -> list[int]:
    """Publish the category report after each run as versions 0, 1, ... of ``report_root``."""
    _, runs = collected_run_versions(orders, products)
    return publish_versions(revenue_by_category_history(orders, products), report_root, runs)
