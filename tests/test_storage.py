"""Object-store settings and table addresses."""

from tidemark.sources.storage import parquet_table_path, s3a_options, table_path


def test_s3a_options():
    opts = s3a_options("http://store:9000", "key", "secret")
    assert opts["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert opts["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert opts["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert opts["spark.hadoop.fs.s3a.access.key"] == "key"


def test_paths():
    assert table_path("s3a://lake/", "silver", "orders") == "s3a://lake/silver/orders"
    assert parquet_table_path("/data", "shop_orders") == "/data/shop_orders.parquet"


def test_shuffle_partitions_follow_input_size(spark, small):
    from tidemark.session import input_bytes, shuffle_partitions_for

    size = input_bytes(spark, [f"{small}/bronze_orders.parquet", f"{small}/missing.parquet"])
    assert size > 100_000
    assert shuffle_partitions_for(size) == 8
    assert shuffle_partitions_for(10 * 1024**4) == 40960 * 4
