"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.operators.components import components
from tidemark.llm.frames import map_batches, settled

_SEED = 42
_PARTS = 4  # fingerprint parts of 16 bits whose population counts name a tile
_SHINGLES_AT_ONCE = 1 << 17


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Majority of each bit over the XXH64 hashes of all word shingles, repeats included.

    Words are split at ASCII white space after lower-casing A-Z.  A shorter
    text is one shingle; one without words gets 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words)))) if len(words) >= shingle_words else iter([b" ".join(words)])
    ones = np.zeros(64, dtype=np.int64)
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    for at in range(0, count, _SHINGLES_AT_ONCE):
        n = min(_SHINGLES_AT_ONCE, count - at)
        part = np.fromiter(islice(hashes, n), dtype="<u8", count=n)
        ones += np.unpackbits(part.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of each whole text."""
    def hashed(batch: pa.RecordBatch) -> dict:
        values = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "fingerprint": np.array(values, dtype=np.uint64).view(np.int64)}

    return map_batches(docs.select("doc_id", "text"), hashed, "doc_id long, fingerprint long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others, by ``max_bits`` or fewer bits.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest doc_id of the group, which is the document's own if it has no
    near copy.  Null and empty texts share fingerprint 0 and so form a group.
    Rows with a null doc_id are left out; a repeated doc_id links its texts.
    """
    hashed = with_fingerprints(docs.where("doc_id IS NOT NULL"), shingle_words)
    checkpointed = settled(hashed)
    # Exact copies collapse to one row here, so large groups of them cost nothing below.
    unique = settled(checkpointed.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    groups = components(linked(unique, max_bits))
    roots = unique.join(groups, unique.id == groups.node, "left").select("fingerprint", F.coalesce("root", "id").alias("component_id"))
    return checkpointed.join(roots, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _offsets(max_bits: int) -> list[int]:
    """Tile differences that fingerprints within ``max_bits`` can have, one of each pair of opposites."""
    found = []
    for steps in product(range(-max_bits, max_bits + 1), repeat=_PARTS):
        if sum(map(abs, steps)) <= max_bits and steps >= (0,) * _PARTS:
            found.append(sum(s << 5 * i for i, s in enumerate(steps)))
    return found


def linked(unique: DataFrame, max_bits: int, tile_rows: int = 1 << 15) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints (``fingerprint``, ``id``) within ``max_bits`` bits.

    Fingerprints with equal population counts in each 16-bit part form a tile.
    Two tiles whose counts differ by more than ``max_bits`` in total can't
    hold a pair, since each differing bit moves one count by one; such tile
    pairs are never formed.  All others are compared exactly with exclusive-or
    and bit counts.  Large tiles are split into blocks of about ``tile_rows``.
    Within a block, links that connect nothing new are not repeated, so a
    large group of near copies gives about one edge per row, not per pair.
    """
    tile = sum(((F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF))).cast("int") * (1 << 5 * i)) for i in range(_PARTS)), F.lit(0))
    placed = unique.select("fingerprint", "id", tile.alias("home"))
    # At most 17**4 tiles exist, however many fingerprints there are.
    tiles = F.broadcast(placed.groupBy("home").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("blocks")).withColumnRenamed("home", "tile"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    sent = (
        placed.withColumn("tile", F.explode(F.array(*[F.col("home") + F.lit(o) for o in _offsets(max_bits)])))
        .join(tiles, "tile")
        .withColumn("own", own)
        .withColumn("block", F.explode(F.sequence(F.when(F.col("tile") == F.col("home"), F.col("own")).otherwise(F.lit(0)), F.col("blocks") - 1)))
        .select("tile", "block", ((F.col("tile") != F.col("home")) | (F.col("block") != F.col("own"))).alias("visits"), "fingerprint", "id")
    )
    dealt = sent.repartition("tile", "block").sortWithinPartitions("tile", "block", "visits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, block = None, None
        for batch in batches:
            place = batch.column("tile").to_numpy().astype(np.int64) << 32 | batch.column("block").to_numpy()
            visits = batch.column("visits").to_numpy(zero_copy_only=False)
            bits = batch.column("fingerprint").to_numpy().view(np.uint64)
            ids = batch.column("id").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(place)) + 1), len(place)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:
                    continue
                if place[begin] != key:
                    if block is not None:
                        yield from _edges(block.links())
                    key, block = place[begin], Block(max_bits)
                turn = begin + int(np.searchsorted(visits[begin:end], True))
                block.stay(bits[begin:turn], ids[begin:turn])
                yield from _edges(block.visit(bits[turn:end], ids[turn:end]))
        if block is not None:
            yield from _edges(block.links())

    return dealt.mapInArrow(compare, "a long, b long")


def _edges(pairs: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if len(pairs[0]):
        yield pa.RecordBatch.from_arrays([pa.array(x, type=pa.int64()) for x in pairs], ["a", "b"])


class Block:
    """Fingerprints of one block; compares them with each other and with visitors."""

    def __init__(self, max_bits: int):
        self.max_bits, self.bits, self.ids, self.roots = max_bits, np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)

    def stay(self, bits: np.ndarray, ids: np.ndarray) -> None:
        """Add rows of the block itself; all come before any visitor."""
        if len(bits):
            old = len(self.bits)
            self.bits, self.ids = np.concatenate([self.bits, bits]), np.concatenate([self.ids, ids])
            self.roots = np.concatenate([self.roots, np.arange(old, len(self.bits))])
            for at, near in self._near(bits):
                rows, cols = np.nonzero(near)
                self._join(rows + at + old, cols)

    def visit(self, bits: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Edge from each visitor to its first match; its other matches are joined to that one."""
        froms, tos = [], []
        for at, near in self._near(bits) if len(self.bits) else ():
            rows, cols = np.nonzero(near)
            if len(rows):
                first = np.r_[True, rows[1:] != rows[:-1]]
                lead = cols[first][np.cumsum(first) - 1]
                self._join(lead, cols)
                froms.append(ids[at + rows[first]])
                tos.append(self.ids[cols[first]])
        return (np.concatenate(froms), np.concatenate(tos)) if froms else (np.empty(0, np.int64),) * 2

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """An edge from each row to the row that stands for its group."""
        moved = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return self.ids[moved], self.ids[self.roots[moved]]

    def _near(self, bits: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        step = max(1, (1 << 21) // max(1, len(self.bits)))
        for at in range(0, len(bits), step):
            yield at, np.bitwise_count(bits[at : at + step, None] ^ self.bits) <= self.max_bits

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Give both ends of each pair the smaller root, until nothing changes."""
        roots = self.roots
        while True:
            x, y = roots[a], roots[b]
            differ = x != y
            if not differ.any():
                return
            a, b, x, y = a[differ], b[differ], x[differ], y[differ]
            np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
            while (next_roots := roots[roots]).tobytes() != roots.tobytes():
                roots[:] = next_roots
