"""Versioned tables on any Hadoop file system, without a transaction log.

Each publish writes a new folder ``<root>/v<n>``.  Spark's committer writes
``_SUCCESS`` into a folder only after every task committed, so readers take
the highest-numbered folder holding that marker and a failed or interrupted
publish leaves the previous version current.  Older versions stay readable
by number.  The convention assumes one writer per table.

With the session setting ``tidemark.tableFormat=delta`` (and Delta Lake on
the classpath) the same calls write Delta tables instead: a publish is an
overwrite commit and versions are Delta versions read with ``versionAsOf``.
That path is not exercised by the tests, which run without Delta.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources.erasure import has_erasures, without_erased

_VERSION = re.compile(r"^v(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def _listing(spark: SparkSession, root: str) -> dict[int, bool]:
    """Version number -> whether that version is complete."""
    fs, jroot, jvm = _fs(spark, root)
    if not fs.exists(jroot):
        return {}
    found = {}
    for status in fs.listStatus(jroot):
        match = _VERSION.match(status.getPath().getName())
        if status.isDirectory() and match:
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            found[int(match.group(1))] = bool(fs.exists(marker))
    return found


FORMAT_SETTING = "tidemark.tableFormat"


def _delta(spark: SparkSession) -> bool:
    return spark.conf.get(FORMAT_SETTING, "parquet").lower() == "delta"


def _delta_versions(spark: SparkSession, root: str) -> list[int]:
    fs, jroot, _ = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    history = spark.sql(f"DESCRIBE HISTORY delta.`{root}`").select("version").collect()
    return sorted(int(r[0]) for r in history)


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions of the table at ``root``, oldest first."""
    if _delta(spark):
        return _delta_versions(spark, root)
    return sorted(v for v, done in _listing(spark, root).items() if done)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version}"


def publish(df: DataFrame, root: str, partition_by=None) -> tuple[int, int]:
    """Write ``df`` as the next version of the table at ``root``.

    Returns ``(version, rows written)``; rows are counted on the write itself.
    A version number is never reused, not even after a failed attempt.
    Partitioning applies only when every partition column is present.
    """
    spark = df.sparkSession
    if _delta(spark):
        return _publish_delta(df, root, partition_by)
    listing = _listing(spark, root)
    version = max(listing) + 1 if listing else 0
    partitioned = bool(partition_by) and all(c in df.columns for c in partition_by)
    if partitioned and spark.conf.get("spark.sql.adaptive.enabled", "true") == "true":
        # Cluster rows by partition value; AQE splits a large day over several
        # tasks, so each task writes few folders and files stay well sized.
        # Without AQE the hint would put a whole day into one task, so the
        # rows are then written from their existing partitions.
        df = df.hint("rebalance", *partition_by)
    observation = Observation()
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("errorifexists")
    if partitioned:
        writer = writer.partitionBy(*partition_by)
    path = version_path(root, version)
    writer.parquet(path)
    _write_schema(spark, path, df.schema)
    return version, int(observation.get["rows"])


_SCHEMA_FILE = "_tidemark_schema.json"


def _write_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Record the schema beside the data, after the commit, for readers of empty versions."""
    fs, _, jvm = _fs(spark, path)
    out = fs.create(jvm.org.apache.hadoop.fs.Path(path, _SCHEMA_FILE), True)
    try:
        out.write(bytearray(schema.json().encode("utf-8")))
    finally:
        out.close()


def _read_schema(spark: SparkSession, path: str) -> StructType | None:
    fs, _, jvm = _fs(spark, path)
    file = jvm.org.apache.hadoop.fs.Path(path, _SCHEMA_FILE)
    if not fs.exists(file):
        return None
    stream = fs.open(file)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        text = "".join(iter(reader.readLine, None))
    finally:
        stream.close()
    return StructType.fromJson(json.loads(text))


def _publish_delta(df: DataFrame, root: str, partition_by) -> tuple[int, int]:
    observation = Observation()
    writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.format("delta")
    writer = writer.mode("overwrite").option("overwriteSchema", "true")
    if partition_by and all(c in df.columns for c in partition_by):
        writer = writer.partitionBy(*partition_by)
    writer.save(root)
    return _delta_versions(df.sparkSession, root)[-1], int(observation.get["rows"])


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Read version ``version`` of the table at ``root``, or the newest complete one."""
    if _delta(spark):
        reader = spark.read.format("delta")
        if version is not None:
            reader = reader.option("versionAsOf", version)
        return reader.load(root)
    done = versions(spark, root)
    if version is None:
        if not done:
            raise FileNotFoundError(f"no complete version under {root}")
        version = done[-1]
    elif version not in done:
        raise FileNotFoundError(f"version {version} of {root} is missing or incomplete")
    path = version_path(root, version)
    return without_erased(spark, path, read_version_files(spark, path))


def read_version_files(spark: SparkSession, path: str) -> DataFrame:
    """All files of the version at ``path``, those replaced by an erasure included."""
    schema = _read_schema(spark, path)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_versions(spark: SparkSession, root: str, numbers: Sequence[int]) -> DataFrame:
    """Several unpartitioned versions of the table at ``root``, stacked, in one scan unless rows were erased from them."""
    if _delta(spark):
        return reduce(DataFrame.unionByName, [read_version(spark, root, n) for n in numbers])
    missing = sorted(set(numbers).difference(versions(spark, root)))
    if missing or not numbers:
        raise FileNotFoundError(f"versions {missing} of {root} are missing or incomplete")
    paths = [version_path(root, n) for n in numbers]
    if any(has_erasures(spark, path) for path in paths):
        return reduce(DataFrame.unionByName, [read_version(spark, root, n) for n in numbers])
    schema = _read_schema(spark, paths[-1])
    return (spark.read.schema(schema) if schema else spark.read).parquet(*paths)


def _changes_on(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/_changes/{version}"


def changes_root(spark: SparkSession, root: str) -> str:
    """Where rows that change the newest version of the table at ``root`` are published, as versions of their own."""
    return _changes_on(root, max(versions(spark, root), default=-1))


def pending_changes(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the changes stored since the newest version."""
    return versions(spark, changes_root(spark, root))


def read_changes(spark: SparkSession, root: str) -> list[DataFrame]:
    """Changes to the last two versions: one stored while the newest was being made may not be part of it."""
    newest = max(versions(spark, root), default=-1)
    folders = [_changes_on(root, v) for v in (newest, newest - 1) if v >= -1]
    return [read_versions(spark, folder, numbers) for folder in folders if (numbers := versions(spark, folder))]


def stored_versions(spark: SparkSession, root: str) -> list[str]:
    """Paths of all complete versions of the table at ``root`` and of the changes stored beside them, newest version first."""
    found = versions(spark, root)[::-1]
    changes = [_changes_on(root, v) for v in (*found, -1)]
    return [version_path(root, v) for v in found] + [version_path(folder, n) for folder in changes for n in versions(spark, folder)]


def has_version(spark: SparkSession, root: str) -> bool:
    return bool(versions(spark, root))

