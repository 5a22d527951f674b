"""Sources and sinks: JDBC, history folders, versioned tables, object stores."""

from tidemark.sources.history import append_history, read_history
from tidemark.sources.storage import parquet_table_path, s3a_options, table_path
from tidemark.sources.versions import publish, read_version, version_path

__all__ = [
    "append_history",
    "parquet_table_path",
    "publish",
    "read_history",
    "read_version",
    "s3a_options",
    "table_path",
    "version_path",
]
