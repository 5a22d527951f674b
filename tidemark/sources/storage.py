"""Table addresses and object-store options."""

from __future__ import annotations


def table_path(root: str, layer: str, table: str) -> str:
    """``<root>/<layer>/<table>``, the address of a table in the lake."""
    return f"{root.rstrip('/')}/{layer}/{table}"


def parquet_table_path(folder: str, name: str) -> str:
    """A table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def s3a_options(endpoint: str, access_key: str, secret_key: str, path_style: bool = True,
                ssl: bool | None = None) -> dict[str, str]:
    """Session settings for an S3-compatible store reached through ``s3a://`` paths.

    Pass them to ``SparkSession.builder.config`` together with the
    hadoop-aws package on the classpath.
    """
    options = {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
    if ssl is None:
        ssl = endpoint.startswith("https://")
    options["spark.hadoop.fs.s3a.connection.ssl.enabled"] = str(ssl).lower()
    return options
