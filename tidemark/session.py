"""Session setup and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "tidemark", master: str | None = None, conf: dict | None = None):
    """Create (or reuse) a session with UTC time, AQE and the UI off.

    ``conf`` entries override the defaults, so a cluster can size
    ``spark.sql.shuffle.partitions`` to its data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        # AQE coalesces small shuffle partitions, splits skewed ones and
        # turns joins into broadcasts once a side's measured size allows.
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.io.compression.codec": "zstd",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.  Only
    in local mode, where driver and executors share one machine, is a fresh
    temporary folder taken when the setting is absent.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/tidemark/{label}-{uuid.uuid4().hex}"


def input_bytes(spark: SparkSession, paths) -> int:
    """Total size in bytes of the files under ``paths``, from the file system's summary."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(conf)
        if fs.exists(jpath):
            total += int(fs.getContentSummary(jpath).getLength())
    return total


def shuffle_partitions_for(size_bytes: int, target_bytes: int = 256 * 1024**2, minimum: int = 8) -> int:
    """Shuffle partitions that keep each around ``target_bytes`` of (compressed) input.

    Parquet expands several times once decoded, so this is a starting count
    for ``spark.sql.shuffle.partitions``; AQE then coalesces partitions that
    turn out small and splits skewed ones.
    """
    return max(minimum, -(-size_bytes // target_bytes) * 4)
