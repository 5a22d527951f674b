"""Erase rows from Parquet tables whose files are never changed in place.

An erasure finds the files that hold a row to erase and writes what is left of
them into a hidden folder of the table.  Then it publishes the list of replaced
files; that one commit switches every reader from the old files to the new
ones.  So

* files without an erased row are neither read again nor touched;
* a reader sees the table before or after an erasure, never in between;
* a run interrupted before its commit has changed nothing and can be repeated.

No file is deleted here: readers ignore replaced files at once, and
``replaced_files`` lists them for whoever may delete from the storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

_FILE = "__file"


def _commits(spark: SparkSession, path: str) -> list[str]:
    """Folders under ``path`` that each list the files replaced by one finished erasure."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_erasures")
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    found = [status.getPath() for status in fs.listStatus(root)]
    return sorted(str(folder) for folder in found if fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")))


def has_erasures(spark: SparkSession, path: str) -> bool:
    """Whether rows were erased from the files at ``path``."""
    return bool(_commits(spark, path))


def _replacements(spark: SparkSession, path: str) -> list:
    """``(file, rows_left)`` per replaced file: its name and the folder with what is left of it."""
    done = _commits(spark, path)
    return spark.read.parquet(*done).collect() if done else []


def replaced_files(spark: SparkSession, path: str) -> list[str]:
    """Files of the table that no reader uses any more and that still hold erased rows until they are deleted."""
    return sorted(r["file"] for r in _replacements(spark, path))


def _parts(spark: SparkSession, path: str, base: DataFrame, replaced: list) -> DataFrame:
    """The table's rows with the file each comes from; Spark skips replaced files by their names."""
    folders = sorted({r["rows_left"] for r in replaced})
    parts = [base, *[spark.read.schema(base.schema).parquet(folder) for folder in folders]]
    old, name = [r["file"] for r in replaced], F.col("_metadata.file_path")
    live = [(part.where(~name.isin(old)) if old else part).select(*[F.col(f"`{c}`") for c in base.columns], name.alias(_FILE)) for part in parts]
    return reduce(DataFrame.unionByName, live)


def without_erased(spark: SparkSession, path: str, base: DataFrame) -> DataFrame:
    """``base``, as read from the Parquet files at ``path``, after all erasures."""
    replaced = _replacements(spark, path)
    return _parts(spark, path, base, replaced).drop(_FILE) if replaced else base


def erase_rows(spark: SparkSession, path: str, base: DataFrame, keys: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Erase every row whose key is in ``keys`` (one column) from the table at ``path``; returns the key and its ``rows_erased``.

    ``base`` is the table as its files hold it, without regard to erasures.
    """
    checkpoint_root(spark)
    key, (name,) = keys.where(F.col(keys.columns[0]).isNotNull()).distinct(), keys.columns
    rows = _parts(spark, path, base, _replacements(spark, path))
    found = rows.join(key, name, "left_semi").groupBy(name, _FILE).agg(F.count("*").alias("n")).checkpoint()
    files = [r[0] for r in found.select(_FILE).distinct().collect()]
    if files:
        folder = f"{path.rstrip('/')}/_rows_left/{uuid.uuid4().hex}"
        left = rows.where(F.col(_FILE).isin(files)).join(key, name, "left_anti").drop(_FILE)
        writer = left.write.partitionBy(*partition_by) if partition_by else left.write
        writer.parquet(folder)
        replaced = spark.createDataFrame([(file, folder) for file in files], "file string, rows_left string")
        replaced.coalesce(1).write.parquet(f"{path.rstrip('/')}/_erasures/{uuid.uuid4().hex}")
    return found.groupBy(name).agg(F.sum("n").alias("rows_erased"))
