"""Session helpers: the shared work folder comes from spark.checkpoint.dir."""

from __future__ import annotations

from tidemark.session import build_session, checkpoint_root, work_dir


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first.startswith(f"{root}/tidemark/job-") and first != second
    assert spark.sparkContext.getCheckpointDir() is not None


def test_build_session_reuses_the_running_session(spark):
    same = build_session(conf={"spark.sql.shuffle.partitions": "8"})
    assert same.sparkContext is spark.sparkContext
    assert same.conf.get("spark.sql.session.timeZone") == "UTC"
    assert same.conf.get("spark.sql.adaptive.enabled") == "true"
