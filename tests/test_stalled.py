"""Stalled orders: late, repeated and split rows, and a restart, against a plain loop over all rows."""

from __future__ import annotations

import datetime as dt
import random

from builders import ORDER_HISTORY, UTC, lineage
from tidemark.session import work_dir
from tidemark.streaming.stalled import read_stalled, report_micro_batch, watch_stalled

START = dt.datetime(2024, 3, 1, tzinfo=UTC)


def _row(order, status, day, placed=0):
    """One order as a snapshot shows it ``day`` days after the first of March; placed so many days after it."""
    at = None if day is None else START + dt.timedelta(days=day)
    when = None if placed is None else START + dt.timedelta(days=placed)
    return (order, 1, 1, 1, None, status, when) + lineage(at, None if day is None else f"run{day}")


def _expected(rows):
    found = {}
    for order in {r[0] for r in rows}:
        own = [(r[-2], r[5], r[6]) for r in rows if r[0] == order and r[-2]]
        stalled = [at for at, status, placed in own if status == "pending" and placed and at >= placed + dt.timedelta(days=7)]
        if stalled:
            found[order] = (min(stalled), min((at for at, status, _ in own if status != "pending" and at > min(stalled)), default=None))
    return found


def _found(spark, root):
    aware = lambda t: t and t.astimezone(UTC)
    return {r["order_id"]: (aware(r["reported_at"]), aware(r["resolved_at"])) for r in read_stalled(spark, root).collect()}


def _write(spark, rows, path):
    spark.createDataFrame(rows, ORDER_HISTORY).coalesce(1).write.mode("append").parquet(path)


def test_any_arrival_order_and_a_restart_give_the_batch_result(spark):
    draw = random.Random(5)
    rows = [_row(order, draw.choice(["pending", "pending", "pending", "completed", "Pending", None]), day, draw.choice([0, 0, 3, None]))
            for order in range(40) for day in draw.sample([None, 1, 6, 7, 8, 10, 12, 15], 5)]
    for seed in (1, 2):
        random.Random(seed).shuffle(rows)
        root = work_dir(spark, "test_stalled")
        schema = spark.createDataFrame([], ORDER_HISTORY).schema
        for part in (rows[:70], rows[70:130], rows[130:] + rows[:20]):  # the last part repeats rows
            for at in range(0, len(part), 35):
                _write(spark, part[at:at + 35], f"{root}/incoming")
            watch_stalled(spark, f"{root}/incoming", schema, f"{root}/reports", f"{root}/progress", max_files_per_trigger=1).awaitTermination()
        assert _found(spark, f"{root}/reports") == _expected(rows)


def test_reports_appear_as_snapshots_arrive_and_replays_change_nothing(spark):
    root = work_dir(spark, "test_stalled")
    frame = lambda *rows: spark.createDataFrame(list(rows), ORDER_HISTORY)
    days = [frame(_row(1, "pending", 6)), frame(_row(1, "pending", 7)), frame(_row(1, "completed", 9)), frame(_row(1, "pending", 10))]
    seen = days[0]
    report_micro_batch(days[0], seen, root)
    assert _found(spark, root) == {}
    for day, expected in zip(days[1:], [None, 9, 9]):
        seen = seen.unionByName(day)
        for _ in range(2):
            report_micro_batch(day, seen, root, fold_after=2)
        assert _found(spark, root) == {1: (START + dt.timedelta(days=7), expected and START + dt.timedelta(days=expected))}
