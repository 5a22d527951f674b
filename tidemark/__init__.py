"""tidemark: a PySpark batch pipeline for a retail shop's operational tables.

Source tables are extracted over JDBC into an append-only history (bronze),
reduced to the latest row per business key (silver) and summarised into
versioned business reports (gold).  Every step is a DataFrame function, so the
same code runs in a unit test on ``local[*]`` and on a cluster.
"""

from tidemark.tables import CUSTOMERS, ORDERS, PRODUCTS, TABLES, TableSpec

__all__ = ["CUSTOMERS", "ORDERS", "PRODUCTS", "TABLES", "TableSpec"]
