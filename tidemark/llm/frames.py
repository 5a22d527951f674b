"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.session import checkpoint_root

#: Texts are long: few rows at a time bound what a task holds in Python.
_ROWS = 2_000


def column(name: str) -> Column:
    """A column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | dict | None], schema: str | StructType) -> DataFrame:
    """Apply a function to ``df`` in Arrow batches of at most ``_ROWS`` rows; it returns columns by name, or None for no rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                if (made := function(whole.slice(at, _ROWS))) is None:
                    continue
                yield pa.RecordBatch.from_arrays([_typed(made[f.name], f.type) for f in arrow], schema=arrow)
        # Worker processes live on after a task; what it took goes back to the system.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def _typed(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, (pa.Array, pa.ChunkedArray)) else pa.array(values, type=kind)


def add_columns(df: DataFrame, function: Callable[[pa.RecordBatch], dict], fields: str) -> DataFrame:
    """All columns of ``df`` and those that ``function`` computes from each batch.

    A column already named like a new one, in any letter case, is replaced.
    """
    new = StructType.fromDDL(fields)
    names = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in names]

    def joined(batch: pa.RecordBatch) -> dict:
        made = function(batch)
        return {f.name: batch.column(f.name) for f in kept} | made

    return map_batches(df, joined, StructType([*kept, *new]))


def settled(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
