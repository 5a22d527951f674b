"""History audits: batch counts, deleted keys, status transitions."""

from __future__ import annotations

from builders import T1, T2, orders_history, products_history
from tidemark.operators.audit import batch_counts, deleted_keys
from tidemark.plans.history_audits import status_transitions
from tidemark.tables import PRODUCTS


def test_batch_counts_keep_repeats_and_group_nulls(spark):
    history = products_history(spark, [
        (1, "a", None, None), (1, "a", None, None), (2, "b", None, None), (None, "c", None, None),
        (1, "a", T1, "r1"), (2, "b", T1, "r1"),
    ])
    rows = {(r["run_id"], r["row_count"], r["distinct_keys"]) for r in batch_counts(history, "product_id").collect()}
    assert rows == {(None, 4, 2), ("r1", 2, 2)}


def test_deleted_keys_are_those_missing_from_the_newest_batch(spark):
    history = products_history(spark, [
        (1, "a", None, None), (2, "b", None, None),
        (1, "a", T1, "r1"), (3, "c", T1, "r1"),
        (1, "a", T2, "r2"),
    ])
    got = sorted((r["key"], r["last_run_id"]) for r in deleted_keys(history, PRODUCTS).collect())
    assert got == [(2, None), (3, "r1")]


def test_status_transitions_count_changes_only(spark):
    history = orders_history(spark, [
        (1, 1, 1, 5, "pending", None, None), (1, 1, 1, 5, "pending", None, None),
        (1, 1, 1, 5, "completed", T1, "r1"), (1, 1, 1, 5, "refunded", T2, "r2"),
        (2, 1, 1, 5, "pending", T1, "r1"), (2, 1, 1, 5, "pending", T2, "r2"),
        (3, 1, 1, 5, "pending", T1, "r1"), (3, 1, 1, 5, None, T2, "r2"),
    ])
    got = sorted(((r["from_status"], r["to_status"], r["transition_count"], r["order_count"])
                  for r in status_transitions(history).collect()), key=repr)
    assert got == sorted([("pending", "completed", 1, 1), ("completed", "refunded", 1, 1), ("pending", None, 1, 1)], key=repr)


def test_attribute_changes_compare_nulls_as_values(spark):
    from builders import customers_history
    from tidemark.plans.history_audits import attribute_changes

    history = customers_history(spark, [
        (1, "Ada", "Lee", "PL", None, None), (1, "Ada", "Lee", "PL", None, None),
        (1, "Ada", None, "PL", T1, "r1"), (1, "Ada", None, "DE", T2, "r2"),
        (2, "Bo", "Ng", "US", T1, "r1"), (2, "Bo", "Ng", "US", T2, "r2"),
    ])
    got = sorted((r["customer_id"], r["run_id"], r["changed_columns"]) for r in attribute_changes(history).collect())
    assert got == [(1, "r1", ["last_name"]), (1, "r2", ["country"])]
