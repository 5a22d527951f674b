"""Text classifier over averaged vectors of hashed words and character n-grams.

A text is the bag of its words and of the character n-grams inside them.
Each feature hashes to a row of a table of learned vectors; their average goes
through a linear softmax.  Vectors and softmax are trained together by
mini-batch stochastic gradient descent in numpy.  Because the softmax is
linear, a trained model folds into one number per table row, and scoring a
text of any length is one average of looked-up numbers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tidemark.llm.hashing import span_hashes

#: Texts are hashed in blocks of about this many characters, which bounds memory.
BLOCK_CHARS = 1 << 17
_SPACE = 32


@dataclass(frozen=True)
class Features:
    """Which features a bag holds and into how many table rows (a power of two) they hash."""

    ngrams: tuple[int, ...] = (3, 5)
    buckets: int = 1 << 18
    lower: bool = True
    #: Count how often a word repeats one of the words just before it.
    repeats: bool = False
    #: Count a word repeated in a row once, so a stutter can't outweigh the rest of the text.
    collapse: bool = False
    #: Neutral features added to every average, so a few chance features can't decide a short text.
    blanks: int = 20


@dataclass(frozen=True)
class Model:
    """A trained classifier: the log-odds each table row adds, and the constant part."""

    features: Features
    weights: np.ndarray
    bias: float


def blocks(texts: Sequence[str | None]) -> Iterator[tuple[list[str], np.ndarray]]:
    """Group texts into blocks of bounded size: the pieces and the index of each piece's text.

    A text longer than a block is cut at white space into several pieces
    where it has any, so no part of it is lost.
    """
    pieces, owners, size = [], [], 0
    for i, text in enumerate(texts):
        text = text or ""
        at = 0
        while at < len(text):
            end = min(len(text), at + BLOCK_CHARS)
            if end < len(text):
                cut = max(text.rfind(" ", at + 1, end), text.rfind("\n", at + 1, end))
                end = cut if cut > at else end
            pieces.append(text[at:end])
            owners.append(i)
            size += end - at
            at = end
            if size >= BLOCK_CHARS:
                yield pieces, np.array(owners)
                pieces, owners, size = [], [], 0
    if pieces:
        yield pieces, np.array(owners)


def bags(pieces: list[str], features: Features) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all features of the pieces, and the piece each belongs to."""
    padded = [" " + " ".join(p.split()) + " " for p in pieces]
    if features.lower:
        padded = [p.lower() for p in padded]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    piece = np.repeat(np.arange(len(padded), dtype=np.int32), [len(p) for p in padded])
    space = codes == _SPACE
    mask = np.uint32(features.buckets - 1)
    rows, owners = [], []

    skipped = None
    edge = np.flatnonzero(space)
    filled = np.diff(edge) > 1
    starts, ends = edge[:-1][filled] + 1, edge[1:][filled]
    if len(starts):
        words = span_hashes(codes, starts, ends)
        if features.collapse:
            again = np.flatnonzero((words[1:] == words[:-1]) & (piece[starts[1:]] == piece[starts[:-1]])) + 1
            if len(again):
                change = np.zeros(len(codes) + 1, dtype=np.int32)
                np.add.at(change, starts[again] - 1, 1)
                np.add.at(change, ends[again], -1)
                skipped = np.cumsum(change[:-1]) > 0
                words, starts = np.delete(words, again), np.delete(starts, again)
        rows.append((words >> np.uint64(40)).astype(np.uint32) & mask)
        owners.append(piece[starts])
        if features.repeats:
            for gap in (1, 2, 3):
                same = np.flatnonzero((words[gap:] == words[:-gap]) & (piece[starts[gap:]] == piece[starts[:-gap]]))
                # One row for all repeated words at this distance, whatever the word.
                rows.append(np.full(len(same), gap, dtype=np.uint32) * np.uint32(977) & mask)
                owners.append(piece[starts[gap:]][same])

    rolling, inner = codes.copy(), np.zeros(len(codes), dtype=bool)
    for n in range(2, max(features.ngrams, default=0) + 1):
        if len(codes) < n:
            break
        # An n-gram may begin or end with the space beside a word, not hold one inside.
        if n > 2:
            inner = inner[:-1] | space[n - 2 : len(codes) - 1]
        else:
            inner = inner[:-1]
        rolling = rolling[:-1] * np.uint32(0x01000193) + codes[n - 1 :]
        if n in features.ngrams:
            at = np.flatnonzero(~inner if skipped is None else ~(inner | skipped[: len(inner)]))
            h = rolling[at] * np.uint32(0x85EBCA6B)
            h ^= h >> np.uint32(15)
            rows.append((h * np.uint32(0xC2B2AE35) >> np.uint32(7)) & mask)
            owners.append(piece[at])
    if not rows:
        return np.empty(0, np.uint32), np.empty(0, np.int32)
    return np.concatenate(rows), np.concatenate(owners)


def score(model: Model, texts: Sequence[str | None]) -> np.ndarray:
    """Probability of label 1 per text, from all of it; a text without words gets the constant part."""
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for pieces, owners in blocks(texts):
        rows, piece = bags(pieces, model.features)
        total += np.bincount(owners, np.bincount(piece, model.weights[rows], len(pieces)), len(texts))
        count += np.bincount(owners, np.bincount(piece, minlength=len(pieces)), len(texts))
    logit = total / np.maximum(count + model.features.blanks, 1) + model.bias
    return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def train(texts: Sequence[str], labels: Sequence[int], features: Features = Features(), dim: int = 4,
          visits: int = 15_000, rate: float = 0.5, batch: int = 32, seed: int = 7,
          min_texts: int = 3, positive_share: float | None = None) -> Model:
    """Fit vectors and softmax to labelled texts.

    Texts are visited ``visits`` times in all.  With ``positive_share``, texts
    count so that label 1 makes up that share of them.  Where only one label
    occurs every score is near it, and without texts every score is 0.5.
    """
    y = np.asarray(labels, dtype=np.int64)
    if len(y) == 0 or y.min() == y.max():
        return Model(features, np.zeros(features.buckets, np.float32), 0.0 if len(y) == 0 else 6.0 * (2 * int(y[0]) - 1))
    docs = []
    for text in texts:
        found = [bags(pieces, features)[0] for pieces, _ in blocks([text])]
        rows, times = np.unique(np.concatenate(found) if found else np.empty(0, np.uint32), return_counts=True)
        docs.append((rows.astype(np.int32), (times / max(times.sum() + features.blanks, 1)).astype(np.float32)))
    # Features of one or two texts would only teach those texts by heart.
    common = np.bincount(np.concatenate([rows for rows, _ in docs]), minlength=features.buckets) >= min_texts
    docs = [(rows[common[rows]], share[common[rows]]) for rows, share in docs]
    ones = y.mean()
    weight = np.where(y == 1, positive_share / ones, (1 - positive_share) / (1 - ones)) if positive_share else np.ones(len(y))
    rng = np.random.default_rng(seed)
    # Few texts are read more often, so small samples train as long as large ones.
    epochs = max(3, min(40, visits // len(docs)))
    # Zero at first, so rows no training text touched add nothing to a score.
    table = np.zeros((features.buckets, dim), np.float32)
    out = rng.normal(0, 0.5, (dim, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    # Steps are scaled per table row by the size of its past gradients, so rare features learn too.
    seen, seen_out, seen_bias = np.full(features.buckets, 1e-8, np.float32), 1e-8, 1e-8
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(docs))
        for at in range(0, len(order), batch):
            part = [docs[i] for i in order[at : at + batch]]
            sizes = [len(rows) for rows, _ in part]
            rows, share = np.concatenate([r for r, _ in part]), np.concatenate([s for _, s in part])
            owner = np.repeat(np.arange(len(part)), sizes)
            mean = np.zeros((len(part), dim), np.float32)
            filled = np.flatnonzero(sizes)
            if len(filled):
                begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])[filled]
                mean[filled] = np.add.reduceat(table[rows] * share[:, None], begins)
            logits = mean @ out + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(part)), y[order[at : at + batch]]] -= 1
            p *= weight[order[at : at + batch], None]
            into, by_out = p @ out.T, mean.T @ p / len(part)
            unique, where = np.unique(rows, return_inverse=True)
            grad = np.stack([np.bincount(where, share * into[owner, k], len(unique)) for k in range(dim)], 1)
            seen[unique] += (grad**2).mean(1)
            table[unique] -= step * grad / np.sqrt(seen[unique])[:, None]
            seen_out += float((by_out**2).mean())
            out -= step * 0.1 * by_out / np.sqrt(seen_out)
            by_bias = p.mean(0)
            seen_bias += float((by_bias**2).mean())
            bias -= step * 0.1 * by_bias / np.sqrt(seen_bias)
    fold = out[:, 1] - out[:, 0]
    return Model(features, table @ fold, float(bias[1] - bias[0]))
