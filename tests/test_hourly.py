"""Hourly revenue from a stream: late orders, split snapshots, repeats and replays."""

from __future__ import annotations

import datetime as dt

from builders import ORDER_HISTORY, UTC, lineage, money
from tidemark.session import work_dir
from tidemark.streaming.hourly import add_arrivals, hourly_revenue

START = dt.datetime(2024, 3, 1, 12, tzinfo=UTC)


def _row(order, amount, snapshot, placed):
    """An order of ``placed`` hours after the start, as the snapshot of so many days after it shows it."""
    at = None if snapshot is None else START + dt.timedelta(days=snapshot)
    return (order, 1, 1, 1, money(amount), "x", None if placed is None else START + dt.timedelta(hours=placed)) + lineage(at, snapshot and f"r{snapshot}")


def test_orders_count_once_and_late_ones_apart(spark):
    batches = [[_row(1, 10, None, 0), _row(2, None, None, 0.5)],
               [_row(1, 99, 1, 0), _row(3, 5, 1, 0.9)],  # no earlier snapshot: not late
               [_row(4, 7, 3, -0.1), _row(5, 1, 3, 0.2), _row(6, 1, 3, None)],  # more, and less, than a day before snapshot 1
               [_row(7, 3, 3, 0), _row(5, 50, 3, 0.2)],  # the rest of snapshot 3
               [_row(8, 4, 4, 47.9), _row(9, 6, 4, 48)]]
    root = work_dir(spark, "test_hourly")
    for rows in batches:
        for _ in range(2):  # every micro-batch is replayed
            add_arrivals(spark.createDataFrame(rows, ORDER_HISTORY), root, fold_after=4)
    found = {round((r["hour_start"].astimezone(UTC) - START).total_seconds() / 3600): tuple(r)[1:] for r in hourly_revenue(spark, root).collect()}
    assert found == {-1: (0, money(0), 1, money(7)), 0: (5, money(19), 0, money(0)), 47: (0, money(0), 1, money(4)), 48: (1, money(6), 0, money(0))}
