"""Seeded uniform draws that do not depend on partitioning.

``rand(seed)`` changes with the number and order of partitions.  These draws
instead hash ``'<seed>:<field>:<id>'`` with MD5 and read the first 15 hex
digits as a 60-bit integer, so a row's values depend only on the seed, the
field and the row's id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_long(seed: int, field: str, row_id: str | Column) -> Column:
    """A uniform non-negative 60-bit integer for (``seed``, ``field``, ``row_id``)."""
    row_id = F.col(row_id) if isinstance(row_id, str) else row_id
    digest = F.md5(F.concat(F.lit(f"{seed}:{field}:"), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def uniform_index(seed: int, field: str, row_id: str | Column, size: int | Column) -> Column:
    """A uniform integer in ``[0, size)``."""
    size = F.lit(size) if isinstance(size, int) else size
    return F.pmod(uniform_long(seed, field, row_id), size.cast("long"))
