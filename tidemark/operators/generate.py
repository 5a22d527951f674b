"""Seeded table generators for test data at any scale.

Every value is a hash draw of (seed, field, row id), so the same parameters
give the same rows whatever the partitioning, and rows are generated by the
executors from ``spark.range`` rather than built on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.draws import uniform_index
from tidemark.operators.ranking import positions

# Our own small vocabularies for invented names.
FIRST_NAMES = ("Ada", "Bruno", "Chiara", "Dmitri", "Elif", "Farah", "Goran", "Hana", "Ines", "Jonas",
               "Kasia", "Luca", "Maja", "Nils", "Olga", "Pavel", "Rosa", "Sven", "Tomas", "Zofia")
LAST_NAMES = ("Adler", "Berg", "Costa", "Dahl", "Eriksen", "Ferreira", "Gomez", "Horvat", "Ivanova",
              "Jensen", "Kowalski", "Lindqvist", "Moreau", "Novak", "Olsen", "Petrov", "Rossi",
              "Schmidt", "Tanaka", "Weber")
COUNTRIES = ("Poland", "Germany", "France", "Spain", "Italy", "Sweden", "Norway", "Czechia",
             "Portugal", "Netherlands")
PRODUCT_WORDS = ("amber", "brisk", "cedar", "delta", "ember", "fable", "glade", "harbor", "ivory",
                 "jolly", "kettle", "lumen", "maple", "nimbus", "orbit", "prism", "quartz", "river",
                 "summit", "timber")
# The five product categories and four order statuses of the shop.
CATEGORIES = ("Electronics", "Clothing", "Books", "Sports", "Home")
STATUSES = ("completed", "pending", "cancelled", "refunded")


def _pick(values: tuple[str, ...], seed: int, field: str, row_id: str) -> F.Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (uniform_index(seed, field, row_id, len(values)) + 1).cast("int"))


def generate_customers(spark: SparkSession, n: int = 100, seed: int = 0) -> DataFrame:
    """``n`` customers with keys 1..n, invented names, an email and a country."""
    ids = spark.range(1, n + 1).select(F.col("id").alias("customer_id"))
    first = _pick(FIRST_NAMES, seed, "first_name", "customer_id")
    last = _pick(LAST_NAMES, seed, "last_name", "customer_id")
    return ids.select(
        "customer_id",
        first.alias("first_name"),
        last.alias("last_name"),
        F.lower(F.concat(first, F.lit("."), last, F.col("customer_id").cast("string"), F.lit("@example.com"))).alias("email"),
        _pick(COUNTRIES, seed, "country", "customer_id").alias("country"),
    )


def generate_products(spark: SparkSession, n: int = 50, seed: int = 0) -> DataFrame:
    """``n`` products with keys 1..n: a two-word name, a category, a price of 5.00-500.00."""
    ids = spark.range(1, n + 1).select(F.col("id").alias("product_id"))
    name = F.initcap(F.concat_ws(" ", _pick(PRODUCT_WORDS, seed, "word1", "product_id"),
                                 _pick(PRODUCT_WORDS, seed, "word2", "product_id")))
    cents = uniform_index(seed, "price", "product_id", 49_501) + F.lit(500)
    return ids.select(
        "product_id",
        name.alias("name"),
        _pick(CATEGORIES, seed, "category", "product_id").alias("category"),
        (cents.cast("decimal(12,0)") / F.lit(100)).cast("decimal(12,2)").alias("price"),
    )


def _year_before(end: dt.datetime) -> int:
    try:
        start = end.replace(year=end.year - 1)
    except ValueError:  # 29 February
        start = end.replace(year=end.year - 1, day=28)
    return int((end - start).total_seconds())


def generate_orders(
    customers: DataFrame,
    products: DataFrame,
    n: int = 500,
    seed: int = 0,
    end: dt.datetime | str = "2026-12-15 00:00:00",
) -> DataFrame:
    """``n`` orders with keys 1..n over existing customers and products.

    ``customer_id`` and ``product_id`` are uniform over the given tables'
    distinct non-NULL keys; quantity is uniform over 1-5; ``total_amount`` is
    the product's price times quantity, to the cent; status is uniform over
    the four statuses; ``order_date`` is uniform over the year before ``end``
    at one-second resolution.  Keys are numbered 1..k in key order by a
    distributed ranking and each order joins its drawn number, so no key list
    passes through the driver.
    """
    spark = customers.sparkSession
    if isinstance(end, str):
        end = dt.datetime.fromisoformat(end)
    if end.tzinfo is None:
        end = end.replace(tzinfo=dt.timezone.utc)
    span = _year_before(end)
    cust = positions(customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct(),
                     F.col("customer_id").asc(), "__c")
    prod = positions(products.select("product_id", "price").where(F.col("product_id").isNotNull())
                     .dropDuplicates(["product_id"]), F.col("product_id").asc(), "__p")
    n_cust = cust.count()
    n_prod = prod.count()
    if n_cust == 0 or n_prod == 0:
        raise ValueError("orders need at least one customer and one product")
    draws = spark.range(1, n + 1).select(
        F.col("id").alias("order_id"),
        (uniform_index(seed, "customer", "id", n_cust) + 1).alias("__c"),
        (uniform_index(seed, "product", "id", n_prod) + 1).alias("__p"),
        (uniform_index(seed, "quantity", "id", 5) + 1).cast("int").alias("quantity"),
        _pick(STATUSES, seed, "status", "id").alias("status"),
        F.timestamp_seconds(F.lit(int(end.timestamp()) - span) + uniform_index(seed, "order_date", "id", span))
        .alias("order_date"),
    )
    joined = draws.join(cust, "__c").join(prod, "__p")
    return joined.select(
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        (F.col("price") * F.col("quantity")).cast("decimal(12,2)").alias("total_amount"),
        "status",
        "order_date",
    )
