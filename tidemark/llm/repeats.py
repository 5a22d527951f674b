"""Removal of passages that an earlier document already holds, by hashes of word windows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.frames import column, map_batches
from tidemark.llm.hashing import span_hashes

#: Documents are hashed together in blocks of about this many bytes.
BLOCK_BYTES = 1 << 18


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word of UTF-8 text split at ASCII white space."""
    codes = np.frombuffer(data, dtype=np.uint8)
    inside = np.zeros(len(codes) + 2, dtype=np.int8)
    inside[1:-1] = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


class Windows:
    """Hashes of all word windows of a block of documents.

    ``hashes[i]`` identifies window ``i`` of ``size`` words and ``anchors[i]``
    the smallest hash among the half-length windows inside it.  Equal windows
    have equal anchors, so a window whose anchor no other document has can't
    be repeated.
    """

    def __init__(self, texts: list[bytes], size: int):
        data = b" ".join(texts)
        self.starts, self.ends = word_spans(data)
        edges = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.doc = (np.searchsorted(edges, self.starts, side="right") - 1).astype(np.int32)
        count, half = len(self.starts), (size + 1) // 2
        if count < size:
            self.at = self.hashes = self.anchors = np.empty(0, np.uint64)
            self.at = self.at.astype(np.int64)
            return
        words = span_hashes(np.frombuffer(data, dtype=np.uint8), self.starts, self.ends)
        at = np.arange(count - half + 1)
        least = span_hashes(words, at, at + half)
        # Running minimum over size - half + 1 neighbours, doubling the reach each time.
        reach, need = 1, size - half + 1
        while reach < need:
            step = min(reach, need - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        self.at = np.flatnonzero(self.doc[size - 1 :] == self.doc[: count - size + 1])
        self.hashes = span_hashes(words, self.at, self.at + size)
        self.anchors = least[self.at]


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    block, first, size = [], 0, 0
    for i, text in enumerate(texts):
        block.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(block[-1])
        if size >= BLOCK_BYTES:
            yield first, block
            block, first, size = [], i + 1, 0
    if block:
        yield first, block


def _distinct(docs: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of document and hash once."""
    order = np.lexsort((hashes, docs))
    docs, hashes = docs[order], hashes[order]
    new = np.ones(len(docs), dtype=bool)
    new[1:] = (docs[1:] != docs[:-1]) | (hashes[1:] != hashes[:-1])
    return docs[new], hashes[new]


def _hashes(docs: DataFrame, pick: Callable[[Windows, pa.RecordBatch, int], np.ndarray | None], size: int, what: str) -> DataFrame:
    """Distinct hashes per document: of all windows, or of those ``pick`` marks."""
    def hashed(batch: pa.RecordBatch) -> dict:
        ids = batch.column("doc_id").to_numpy()
        found = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
        for first, texts in _blocks(_texts(batch)):
            w = Windows(texts, size)
            values, owners = getattr(w, what), w.doc[w.at]
            marked = pick(w, batch, first)
            if marked is not None:
                values, owners = values[marked], owners[marked]
            owners, values = _distinct(owners, values)
            found.append((ids[first + owners], values))
        return {"doc_id": np.concatenate([f[0] for f in found]), "hash": np.concatenate([f[1] for f in found]).view(np.int64)}

    return map_batches(docs, hashed, "doc_id long, hash long")


def _listed(w: Windows, batch: pa.RecordBatch, first: int, values: np.ndarray) -> np.ndarray:
    """Which windows have their value in the ``hashes`` list of their own document."""
    lists = batch.column("hashes")
    texts = int(w.doc.max()) + 1 if len(w.doc) else 0
    offsets = lists.offsets.to_numpy()[first : first + texts + 1]
    listed = lists.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]].view(np.uint64) if texts else np.empty(0, np.uint64)
    if not len(listed) or not len(w.at):
        return np.zeros(len(w.at), dtype=bool)
    # A document's number mixed into the hash keeps the lists of a block apart.
    salt = lambda docs: docs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    own = listed ^ salt(np.repeat(np.arange(texts), np.diff(offsets)))
    return np.isin(values ^ salt(w.doc[w.at]), own)


def _per_document(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("doc_id").agg(F.collect_list("hash").alias("hashes"))


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with the words removed that lie in a window an earlier document also holds.

    A window is ``window`` consecutive words (split at ASCII white space, as
    written) of one document; it is repeated if its words also stand in a document with
    a smaller doc_id.  Overlapping repeated windows merge into one removed
    interval.  ``text`` becomes the kept words joined by one space, or stays as it was
    where nothing is removed; ``n_words`` and ``n_removed`` are added (columns
    of those names are replaced).  A null text has no words and stays null.
    Rows with a null doc_id come before every other in no order, so they pass
    unchanged; a repeated doc_id is one document.

    Only windows whose half-length anchor occurs in two documents are counted
    in Spark: the others can't be repeated, and they are nearly all.
    """
    # Both joins below take whole rows, so that they share one shuffle of the texts.
    rows = docs.select("doc_id", F.struct(*[column(c) for c in docs.columns]).alias("row"))
    known = rows.where("doc_id IS NOT NULL")
    anchors = _hashes(docs.where("doc_id IS NOT NULL").select("doc_id", "text"), lambda w, batch, first: None, window, "anchors")
    shared = anchors.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("hash")
    candidates = known.join(_per_document(anchors.join(shared, "hash")), "doc_id")
    windows = _hashes(candidates, lambda w, batch, first: _listed(w, batch, first, w.anchors), window, "hashes")
    holders = windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeated = _per_document(windows.join(holders, "hash").where("doc_id > first").select("doc_id", "hash"))

    kept = StructType([f for f in docs.schema if f.name.lower() not in ("n_words", "n_removed")])

    def cut(batch: pa.RecordBatch) -> dict:
        texts, n_words, n_removed = _texts(batch), [], []
        for first, block in _blocks(texts):
            w = Windows(block, window)
            change = np.zeros(len(w.starts) + 1, dtype=np.int64)
            marked = w.at[_listed(w, batch, first, w.hashes)]
            np.add.at(change, marked, 1)
            np.add.at(change, marked + window, -1)
            removed = np.cumsum(change[:-1]) > 0
            bounds = np.searchsorted(w.doc, np.arange(len(block) + 1))
            for i, (begin, end) in enumerate(zip(bounds, bounds[1:])):
                gone = removed[begin:end]
                n_words.append(int(end - begin))
                n_removed.append(int(gone.sum()))
                if n_removed[-1]:
                    words = block[i].split()
                    texts[first + i] = b" ".join(words[k] for k in np.flatnonzero(~gone)).decode("utf-8", "surrogatepass")
        row = batch.column("row")
        return {f.name: row.field(f.name) for f in kept} | {"text": texts, "n_words": n_words, "n_removed": n_removed}

    unnamed = rows.where("doc_id IS NULL").withColumn("hashes", F.lit(None).cast("array<bigint>"))
    return map_batches(known.join(repeated, "doc_id", "left").unionByName(unnamed), cut, StructType([*kept, *StructType.fromDDL("n_words long, n_removed long")]))


def _texts(batch: pa.RecordBatch) -> list[str | None]:
    """The texts of a batch of documents, or of whole rows packed in ``row``."""
    return (batch.column("row").field("text") if "row" in batch.schema.names else batch.column("text")).to_pylist()
