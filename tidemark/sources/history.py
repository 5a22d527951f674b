"""The append-only history: partitioned appends and schema-merging reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.sources.erasure import without_erased
from tidemark.tables import PARTITION_COLUMNS


def append_history(df: DataFrame, path: str, partition_by=PARTITION_COLUMNS) -> None:
    """Append one batch under ``year=/month=/day=`` folders; nothing is rewritten.

    The batch is written from its existing partitions: a batch covers one
    ingestion day, so repartitioning by day would funnel it into one task.
    """
    writer = df.write.mode("append")
    if partition_by and all(c in df.columns for c in partition_by):
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_history(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read every batch of a history, merging file schemas by column name.

    Files written before a column existed read it as NULL.  Partition columns
    are recovered from folder names and come last.  Conflicting types for one
    column raise instead of being cast.  ``schema`` lets an empty history be
    read.  Erased rows are gone.
    """
    return without_erased(spark, path, read_history_files(spark, path, schema))


def read_history_files(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All files of a history, those replaced by an erasure included."""
    reader = spark.read.option("mergeSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def has_history(spark: SparkSession, path: str) -> bool:
    """Whether a history has been started at ``path``."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath))


def absent_columns(spark: SparkSession, path: str, required: Sequence[str]) -> list[str]:
    """Names in ``required`` that no file of a history has, sorted.

    Spark's driver reads file footers, newest file first, until every name is found.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    listing, files = root.getFileSystem(conf).listFiles(root, True), []
    while listing.hasNext():
        status = listing.next()
        if status.getPath().getName().endswith(".parquet"):
            files.append((status.getModificationTime(), status.getPath()))
    missing = set(required)
    for _, file in sorted(files, key=lambda f: -f[0]):
        missing -= {part.split("=")[0] for part in file.toString().split("/") if "=" in part}
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(file, conf))
        try:
            fields = reader.getFooter().getFileMetaData().getSchema()
            missing = {name for name in missing if not fields.containsField(name)}
        finally:
            reader.close()
        if not missing:
            break
    return sorted(missing)
