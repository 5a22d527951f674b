"""Byte-level BPE: token ids of whole texts and texts of token ids."""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidemark.llm.frames import add_columns

#: Words and other short pieces of text whose ids a worker process remembers; the store starts anew when full.
_CACHED = 300_000
_WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: White space other than the space and the line feed.
_RARE_SPACES = tuple(c for c in map(chr, range(1 << 16)) if c not in " \n" and regex.match(r"\s", c))


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from code point 256 on, in order.
    """
    letters, spare = [], 256
    for byte in range(256):
        own = 33 <= byte <= 126 or 161 <= byte <= 255 and byte != 173
        letters.append(chr(byte if own else spare))
        spare += not own
    return letters


class Bpe:
    """A vocabulary with its merge ranks, read from a tokenizer's JSON description."""

    def __init__(self, description: str):
        made = json.loads(description)
        letters = _byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        vocabulary = made["model"]["vocab"]
        self.byte_ids = [vocabulary[c] for c in letters]
        self.strings = {i: bytes(byte_of[c] for c in text) for text, i in vocabulary.items()}
        #: Per merge rank the two symbols it joins and the one it makes, and the rank of each pair.
        self.merges = []
        for pair in made["model"]["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges.append((vocabulary[left], vocabulary[right], vocabulary[left + right]))
        self.ranks = {(left, right): rank for rank, (left, right, _) in enumerate(self.merges)}
        self.special = {t["content"]: t["id"] for t in made.get("added_tokens", ())}
        self.strings |= {i: text.encode() for text, i in self.special.items()}
        self._split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; strings of special tokens give those tokens."""
        if self._split is None or not any(s in text for s in self.special):
            return np.frombuffer(self._plain(text), dtype=np.int32)
        parts = [np.int32(self.special[p]).tobytes() if p in self.special else self._plain(p) for p in self._split.split(text)]
        return np.frombuffer(b"".join(parts), dtype=np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """Text of token ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")

    def _plain(self, text: str) -> bytes:
        """Ids of text without special tokens, four bytes each."""
        # A single space between two other characters always begins a word, so what lies
        # between such spaces can be split and encoded by itself, and remembered.
        if "  " in text or "\n " in text or " \n" in text or "\0" in text or any(c in text for c in _RARE_SPACES):
            pieces = _WORDS.findall(text)
        else:
            pieces = text.replace(" ", "\0 ").split("\0")
        found = list(map(self._known.get, pieces))
        if None in found:
            found = [ids if ids is not None else self._piece(piece) for ids, piece in zip(found, pieces)]
        return b"".join(found)

    def _piece(self, piece: str) -> bytes:
        words = _WORDS.findall(piece)
        if len(words) == 1:
            ids = array("i", self.merge(piece.encode("utf-8", "surrogatepass"))).tobytes()
        else:
            ids = b"".join([self._known.get(word) or self._piece(word) for word in words])
        if len(piece) <= 40:
            if len(self._known) >= _CACHED:
                self._known.clear()
            self._known[piece] = ids
        return ids

    def merge(self, word: bytes) -> list[int]:
        """Merge the symbols of one word, lowest rank first and then leftmost.

        Symbols form a doubly linked list.  A queue holds every adjacent pair
        that can merge, as one number made of its rank and place; an entry
        whose symbols have changed since is skipped.
        """
        symbols: list[int | None] = list(map(self.byte_ids.__getitem__, word))
        end, rank_of, merges = len(symbols), self.ranks.get, self.merges
        queue = [rank * end + i for i, rank in enumerate(map(rank_of, zip(symbols, symbols[1:]))) if rank is not None]
        heapify(queue)
        after, before = list(range(1, end + 1)), list(range(-1, end))
        while queue:
            rank, i = divmod(heappop(queue), end)
            left, right, made = merges[rank]
            if symbols[i] != left or (j := after[i]) == end or symbols[j] != right:
                continue
            symbols[i], symbols[j] = made, None
            after[i] = k = after[j]
            before[k] = i
            if k < end and (rank := rank_of((made, symbols[k]))) is not None:
                heappush(queue, rank * end + i)
            if (h := before[i]) >= 0 and (rank := rank_of((symbols[h], made))) is not None:
                heappush(queue, rank * end + h)
        return [s for s in symbols if s is not None]


_loaded: dict[str, Bpe] = {}


def _bpe(name: str, description: str) -> Bpe:
    """One vocabulary per worker process, with the words it has already encoded."""
    if name not in _loaded:
        _loaded[name] = Bpe(description)
    return _loaded[name]


def _description(docs: DataFrame, path: str):
    with open(path, encoding="utf-8") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())  # a few MB, whatever the data


def with_encoded(docs: DataFrame, path: str, function: Callable[[Bpe, pa.RecordBatch], dict], fields: str) -> DataFrame:
    """``docs`` and the columns ``fields`` that ``function`` makes of each batch with the vocabulary at ``path``."""
    shared = _description(docs, path)
    return add_columns(docs, lambda batch: function(_bpe(path, shared.value), batch), fields)


def with_token_ids(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` and ``token_ids``, the ids of each whole text (null and empty texts: none).

    ``path`` is a byte-level BPE vocabulary in the tokenizers library's JSON
    form, which Spark's driver reads.  An existing ``token_ids`` column is replaced.
    """
    return with_encoded(docs, path, lambda bpe, batch: {"token_ids": [bpe.encode(t or "") for t in batch.column("text").to_pylist()]}, "token_ids array<int>")


def with_decoded(docs: DataFrame, path: str, name: str = "text") -> DataFrame:
    """``docs`` and the text that each row's ``token_ids`` stand for, in column ``name`` (null ids: empty)."""
    return with_encoded(docs, path, lambda bpe, batch: {name: [bpe.decode(ids or []) for ids in batch.column("token_ids").to_pylist()]}, f"`{name}` string")


def with_tokens_and_text(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``token_ids`` and, as ``text``, what they decode to, made in one pass."""
    def coded(bpe: Bpe, batch: pa.RecordBatch) -> dict:
        ids = [bpe.encode(t or "") for t in batch.column("text").to_pylist()]
        return {"token_ids": ids, "text": [bpe.decode(i.tolist()) for i in ids]}

    return with_encoded(docs, path, coded, "token_ids array<int>, text string")
