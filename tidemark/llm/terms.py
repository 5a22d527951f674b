"""Word counts per group of documents, summed inside each task before anything is shuffled."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.frames import column

_ROWS_OUT = 50_000
#: Letters stay, A-Z in lower case, as do all bytes of characters beyond ASCII; the rest separates terms.
_LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b > 127 else 32 for b in range(256))


def letter_terms(text: bytes) -> list[bytes]:
    """Runs of letters and non-ASCII characters of a UTF-8 text, A-Z in lower case."""
    return text.translate(_LETTERS).split()


def term_counts(docs: DataFrame, groups: Sequence[str], words: Callable[[bytes], list[bytes]], most: int = 500_000) -> DataFrame:
    """Partial counts: the ``groups`` columns (strings), ``term``, ``count`` of its occurrences and ``n_docs`` that hold it.

    ``words`` splits a text, given in UTF-8, into terms; a null text has none.
    A task keeps up to about ``most`` different terms in memory, then passes
    their counts on and starts afresh, so a term may come several times: sum the
    counts.  However often a word occurs, it leaves a task as few rows.
    """
    schema = StructType.fromDDL(", ".join(f"`{g}` string" for g in groups) + ", term string, count long, n_docs long")
    arrow = to_arrow_schema(schema)

    def rows(found: dict, holders: dict) -> Iterator[pa.RecordBatch]:
        for key, counts in found.items():
            terms = list(counts)
            for at in range(0, len(terms), _ROWS_OUT):
                part = terms[at:at + _ROWS_OUT]
                labels = [pa.array([value] * len(part), pa.string()) for value in key]
                numbers = [pa.array([table[t] for t in part], pa.int64()) for table in (counts, holders[key])]
                yield pa.RecordBatch.from_arrays([*labels, pa.array(part, pa.binary()).cast(pa.string()), *numbers], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, holders = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            keys = zip(*[batch.column(i).to_pylist() for i in range(len(groups))])
            for key, text in zip(keys, batch.column(len(groups))):
                listed = words(text.as_py() or b"")
                found[key].update(listed)
                holders[key].update(set(listed))
            if sum(map(len, found.values())) > most:
                yield from rows(found, holders)
                found.clear()
                holders.clear()
        yield from rows(found, holders)

    return docs.select(*[column(g) for g in groups], F.col("text").cast("binary")).mapInArrow(run, schema)
