"""Incremental upkeep of a current table: batch merges and a stream."""

from __future__ import annotations

import datetime as dt
import tempfile

from builders import T1, T2, products_history
from tidemark.operators.latest import latest_per_key
from tidemark.plans.layers import read_stored
from tidemark.sources.versions import changes_root, pending_changes, publish, read_changes, read_version, versions
from tidemark.streaming.current import fold_changes, stream_current
from tidemark.tables import PARTITION_COLUMNS, PRODUCTS


def _rows(df):
    return sorted(((r["product_id"], r["category"], r["run_id"]) for r in df.collect()), key=repr)


def test_stream_survives_restart_and_late_rows(spark):
    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    incoming, current_root, checkpoint = f"{root}/in", f"{root}/silver/products", f"{root}/_ckpt"
    newest = products_history(spark, [(1, "new", T2, "r2"), (2, "only", T2, "r2")])
    oldest = products_history(spark, [(1, "old", T1, "r1"), (3, "legacy", None, None), (3, "legacy", None, None)])
    schema = newest.schema
    newest.write.mode("append").parquet(incoming)
    stream_current(spark, incoming, schema, PRODUCTS, current_root, checkpoint).awaitTermination()
    fold_changes(spark, current_root, PRODUCTS)
    first = len(versions(spark, current_root))
    # The late, older batch arrives after a restart; a repeat of the first batch too.
    oldest.write.mode("append").parquet(incoming)
    newest.write.mode("append").parquet(incoming)
    stream_current(spark, incoming, schema, PRODUCTS, current_root, checkpoint, max_files_per_trigger=1).awaitTermination()
    fold_changes(spark, current_root, PRODUCTS)
    assert len(versions(spark, current_root)) > first
    expected = latest_per_key(newest.unionByName(oldest), "product_id")
    assert _rows(read_version(spark, current_root)) == _rows(expected) == [(1, "new", "r2"), (2, "only", "r2"), (3, "legacy", None)]
    # Nothing new to read: a restart changes nothing.
    before = versions(spark, current_root)
    stream_current(spark, incoming, schema, PRODUCTS, current_root, checkpoint).awaitTermination()
    assert fold_changes(spark, current_root, PRODUCTS) is None
    assert versions(spark, current_root) == before


def test_stream_recovers_from_a_failure_inside_a_micro_batch(spark, monkeypatch):
    import tidemark.streaming.current as current_module

    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    incoming, current_root, checkpoint = f"{root}/in", f"{root}/silver/products", f"{root}/_ckpt"
    batches = [
        products_history(spark, [(1, "a", T1, "r1"), (2, "b", T1, "r1")]),
        products_history(spark, [(1, "a2", T2, "r2")]),
        products_history(spark, [(3, "c", None, None), (2, "b-old", None, None)]),
    ]
    for batch in batches:
        batch.coalesce(1).write.mode("append").parquet(incoming)
    real_publish = current_module.publish
    calls = {"n": 0}

    def failing_publish(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("simulated failure while publishing")
        return real_publish(*args, **kwargs)

    monkeypatch.setattr(current_module, "publish", failing_publish)
    query = stream_current(spark, incoming, batches[0].schema, PRODUCTS, current_root, checkpoint, max_files_per_trigger=1)
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert query.exception() is not None
    monkeypatch.setattr(current_module, "publish", real_publish)
    stream_current(spark, incoming, batches[0].schema, PRODUCTS, current_root, checkpoint, max_files_per_trigger=1).awaitTermination()
    fold_changes(spark, current_root, PRODUCTS)
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    assert _rows(read_version(spark, current_root)) == _rows(latest_per_key(everything, "product_id"))


def test_micro_batches_write_only_their_own_rows_until_folded(spark):
    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    incoming, current_root, checkpoint = f"{root}/in", f"{root}/silver/products", f"{root}/_ckpt"
    stored = products_history(spark, [(i, "stored", T1, "r1") for i in range(200)])
    publish(stored, current_root, PARTITION_COLUMNS)
    arrivals = [products_history(spark, [(i, "new", T2, "r2")]) for i in (1, 2, 300)]
    for n, arrival in enumerate(arrivals):
        arrival.coalesce(1).write.mode("append").parquet(incoming)
        stream_current(spark, incoming, arrival.schema, PRODUCTS, current_root, checkpoint, fold_after=3).awaitTermination()
        if n < 2:
            assert versions(spark, current_root) == [0]
            assert len(pending_changes(spark, current_root)) == n + 1
            assert sum(df.count() for df in read_changes(spark, current_root)) == n + 1
    # The third arrival reached the limit: all changes are now part of the table.
    assert versions(spark, current_root) == [0, 1] and not pending_changes(spark, current_root)
    expected = _rows(latest_per_key(stored.unionByName(arrivals[0]).unionByName(arrivals[1]).unionByName(arrivals[2]), "product_id"))
    assert _rows(read_version(spark, current_root)) == _rows(read_stored(spark, current_root, PRODUCTS)) == expected


def test_stored_changes_are_sorted_only_after_rows_met_by_key(spark):
    current_root = tempfile.mkdtemp(prefix="tidemark-stream-")
    publish(products_history(spark, [(1, "a", T1, "r1"), (2, "b", T1, "r1")]), current_root, PARTITION_COLUMNS)
    publish(products_history(spark, [(1, "a2", T2, "r2")]), changes_root(spark, current_root))
    current = read_stored(spark, current_root, PRODUCTS)
    # Below the shuffle a task would sort a whole scan split, which can be far larger than a shuffle partition.
    above, below = current._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)
    assert "Sort" in above and "Sort" not in below
    assert _rows(current) == [(1, "a2", "r2"), (2, "b", "r1")]
