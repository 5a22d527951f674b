"""DataFrame operators: deduplication, reports, ranking, audits."""

from tidemark.operators.audit import batch_counts, deleted_keys, history_batch_counts
from tidemark.operators.generate import generate_customers, generate_orders, generate_products
from tidemark.operators.latest import (
    ingested_by,
    latest_as_of,
    latest_per_key,
    missing_columns,
    recency_order,
    require_columns,
)
from tidemark.operators.preview import preview
from tidemark.operators.reports import (
    customer_spend,
    orders_summary_by_status,
    orphan_orders,
    revenue_by_category,
    top_customers,
)

__all__ = [
    "batch_counts",
    "customer_spend",
    "deleted_keys",
    "generate_customers",
    "generate_orders",
    "generate_products",
    "history_batch_counts",
    "ingested_by",
    "latest_as_of",
    "latest_per_key",
    "missing_columns",
    "orders_summary_by_status",
    "orphan_orders",
    "preview",
    "recency_order",
    "require_columns",
    "revenue_by_category",
    "top_customers",
]
