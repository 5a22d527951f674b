"""Descriptions of the three shop tables and of the lineage columns."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Columns that every history row carries after its source columns, in order.
LINEAGE_COLUMNS = ("ingestion_date", "year", "month", "day", "ingestion_timestamp", "run_id")
# Calendar parts of the ingestion day; the storage partition of history and current tables.
PARTITION_COLUMNS = ("year", "month", "day")
TIMESTAMP_COLUMN = "ingestion_timestamp"
RUN_COLUMN = "run_id"


@dataclass(frozen=True)
class TableSpec:
    """One shop table: its short name, business key and source columns."""

    name: str
    key: str
    columns: tuple[str, ...]
    #: Table in the source database, with its schema if it needs one (``dbo.orders``); by default ``name``.
    database_table: str | None = None

    @property
    def source_table(self) -> str:
        """Name to read the table by in the source database."""
        return self.database_table or self.name

    def in_schema(self, schema: str) -> TableSpec:
        """The same table, read from ``schema`` of the source database."""
        return replace(self, database_table=f"{schema}.{self.name}")

    @property
    def history_name(self) -> str:
        """Name of the append-only history table, e.g. ``bronze_orders``."""
        return f"bronze_{self.name}"

    @property
    def source_name(self) -> str:
        """Name of the operational table, e.g. ``shop_orders``."""
        return f"shop_{self.name}"

    @property
    def history_columns(self) -> tuple[str, ...]:
        """Source columns followed by the lineage columns."""
        return self.columns + LINEAGE_COLUMNS


CUSTOMERS = TableSpec(
    "customers", "customer_id", ("customer_id", "first_name", "last_name", "email", "country")
)
PRODUCTS = TableSpec("products", "product_id", ("product_id", "name", "category", "price"))
ORDERS = TableSpec(
    "orders",
    "order_id",
    (
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "total_amount",
        "status",
        "order_date",
    ),
)

# Parents before children: the order in which tables are loaded.
TABLES = (CUSTOMERS, PRODUCTS, ORDERS)
