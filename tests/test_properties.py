"""Properties checked on random small inputs against plain recomputation."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import T1, T2, orders_history
from tidemark.operators.latest import latest_per_key
from tidemark.operators.reports import orders_summary_by_status
from tidemark.plans.backfill import status_summary_history
from tidemark.plans.snapshots import batch_versions

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


rows = st.lists(st.tuples(st.integers(0, 3), st.sampled_from([None, T1, T2]), st.sampled_from([None, "r1", "r2"])), max_size=12)


statuses = st.sampled_from(["pending", "completed", None, "Completed"])
order_rows = st.lists(
    st.tuples(st.integers(0, 4), statuses, st.sampled_from([None, 5, 7]), st.sampled_from([(None, None), (T1, "r1"), (T2, "r2")])),
    min_size=1, max_size=14,
)


@SLOW
@given(items=order_rows)
def test_status_backfill_equals_a_rebuild_per_batch(spark, items):
    # Within one batch a key's rows must be copies: keep the first row per (key, batch).
    seen, data = set(), []
    for key, status, amount, (ts, run) in items:
        if (key, run) not in seen:
            seen.add((key, run))
            data.append((key, 1, 1, amount, status, ts, run))
    history = orders_history(spark, data)
    got = sorted((tuple(r) for r in status_summary_history(history).collect()), key=repr)
    want = []
    for v in sorted(batch_versions(history).collect(), key=lambda r: r["version"]):
        runs = [r for r in batch_versions(history).collect() if r["version"] <= v["version"]]
        cond = F.lit(False)
        for r in runs:
            cond = cond | F.col("run_id").eqNullSafe(F.lit(r["run_id"]))
        summary = orders_summary_by_status(latest_per_key(history.where(cond), "order_id"))
        want += [(v["version"], v["run_id"], v["ingestion_timestamp"]) + tuple(r) for r in summary.collect()]
    assert got == sorted(want, key=repr)
