"""Reports on revenue and orders: worked examples, hot customers, and sketches within their error bounds."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import numpy as np

from builders import ORDER_HISTORY, T1, UTC, lineage, money, orders_history
from tidemark.operators.baskets import bought_together
from tidemark.operators.concentration import revenue_concentration
from tidemark.operators.trends import pending_duration
from tidemark.plans import jobs


def _completed(spark, folder):
    """Exact input of the summaries: (category, day, customer_id, amount) of every completed order with a known product."""
    category = {r["product_id"]: r["category"] for r in jobs.latest_products(spark, folder).collect()}
    orders = jobs.latest_orders(spark, folder).where("status = 'completed' AND order_date IS NOT NULL").collect()
    return [(category[r["product_id"]], r["order_date"].astimezone(UTC).date(), r["customer_id"], r["total_amount"]) for r in orders if r["product_id"] in category]


def test_distinct_buyers_of_spans_are_close(spark, small):
    exact = defaultdict(set)
    for category, day, customer, _ in _completed(spark, small):
        for span in (7, 30, 90, 365):
            if customer is not None and dt.timedelta(0) <= jobs.LAST_DAY - day < dt.timedelta(days=span):
                exact[category, span].add(customer)
    found = {(r["category"], r["span_days"]): r["buyers"] for r in jobs.buyers_by_category(spark, small).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - len(customers)) <= 0.05 * len(customers) for key, customers in exact.items())


def test_percentiles_are_close_in_rank_and_months_merge_into_years(spark, small):
    exact = defaultdict(list)
    for category, day, _, amount in _completed(spark, small):
        if amount is not None:
            exact[category, "month", day.replace(day=1)].append(amount)
            exact[category, "year", day.replace(month=1, day=1)].append(amount)
    found = jobs.order_value_percentiles(spark, small).collect()
    assert {(r["category"], r["period"], r["period_start"]): r["order_count"] for r in found} == {key: len(amounts) for key, amounts in exact.items()}
    for row in found:
        amounts = np.array(exact[row["category"], row["period"], row["period_start"]])
        for share, value in ((0.5, row["median_value"]), (0.95, row["p95_value"])):
            assert np.mean(amounts < value) <= share + 0.01 and np.mean(amounts <= value) >= share - 0.01


def test_concentration_is_the_same_over_any_number_of_ranges(spark):
    orders = orders_history(spark, [(i, c, 5, a, "completed", T1, "r") for i, (c, a) in enumerate([(1, 50), (2, 30), (3, 10), (4, 10), (5, None), (3, 0), (7, 0)])])
    for partitions in (1, 4):
        rows = sorted(tuple(r)[2:] + (r["customer_id"],) for r in revenue_concentration(orders, partitions=partitions).collect())
        assert rows == [(1, money(50), 0.5, True, 1), (2, money(80), 0.8, True, 2), (3, money(90), 0.9, False, 3), (4, money(100), 1.0, False, 4), (5, money(100), 1.0, False, 5), (6, money(100), 1.0, False, 7)]
    free = revenue_concentration(orders.where("customer_id = 5")).first()
    assert (free["revenue"], free["running_share"], free["in_first_80"]) == (Decimal(0), None, False)


def test_pending_share_of_a_worked_example(spark):
    placed = dt.datetime(2024, 1, 1, tzinfo=UTC)
    seen = {1: "1p 3c", 2: "1p 2p 3c", 3: "2p 3p 5p", 4: "4p 5r 6p", 5: "3c 4c", 6: "1p"}  # day and status of each snapshot
    rows = [(order, 1, 1, 1, None, {"p": "pending", "c": "completed", "r": None}[shown[1]], placed) + lineage(placed + dt.timedelta(days=int(shown[0]), hours=5), "r")
            for order, all_shown in seen.items() for shown in all_shown.split()]
    found = sorted(map(tuple, pending_duration(spark.createDataFrame(rows + rows[:4], ORDER_HISTORY)).collect()))
    # Day 3: orders 1, 2 and 3 are watched and two leave.  Day 5: 3 and 4 are watched and one leaves.
    assert [row[:3] for row in found] == [(3, 3, 2), (5, 2, 1)]
    assert np.allclose([row[3] for row in found], [1 / 3, 1 / 6])


def test_large_baskets_count_but_do_not_make_pairs(spark):
    bought = [(0, p) for p in range(200)] + [(c, p) for c in range(1, 4) for p in (5, 6)] + [(4, 5), (4, 7), (5, 7), (5, 6)]
    orders = orders_history(spark, [(i, c, p, 1, "completed", T1, "r") for i, (c, p) in enumerate(bought + bought[:3])])
    found = sorted(tuple(r) for r in bought_together(orders, min_customers=2).collect())
    assert [row[:5] for row in found] == [(5, 6, 4, 5, 5), (5, 7, 2, 5, 3), (6, 7, 2, 5, 3)]
    assert np.isclose(found[0][5], 4 * 6 / 25)
