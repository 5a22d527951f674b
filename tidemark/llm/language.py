"""Language of whole texts: known words first, parts of words where a word is unknown.

A word that the training texts hold is scored by how often each language uses
it.  Any other word falls back to its character n-grams, from the longest down:
the first length of which the model knows any n-gram decides.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import add_columns, settled
from tidemark.llm.terms import letter_terms, term_counts

#: Lengths of the character n-grams, in the order in which they are tried.
LENGTHS = (4, 3, 2, 1)
_LETTER = regex.compile(r"\p{L}")
_SEPARATORS = regex.compile(r"[^\p{L}\p{M}\x00-\x7F]+")
_EDGE = " "
#: Added to every count, so that a language that lacks a word is unlikely, not impossible.
_SMOOTHING = 0.5


def words_of(text: str) -> list[bytes]:
    """The words of a text, in lower case and UTF-8: runs of letters with their marks."""
    text = text.lower()
    return letter_terms((text if text.isascii() else _SEPARATORS.sub(" ", text)).encode("utf-8", "ignore"))


@dataclass(frozen=True)
class Model:
    """``languages`` in order, and per known word or n-gram the row of its log frequencies in ``scores``."""

    languages: tuple[str, ...]
    words: dict[bytes, int]
    grams: dict[str, int]
    scores: np.ndarray


def _log_frequencies(counts: DataFrame, common: DataFrame, languages: tuple[str, ...]) -> tuple[list[str], np.ndarray]:
    """The ``common`` terms and, per term and language, the logarithm of its share among them."""
    rows = counts.join(F.broadcast(common.select("term")), "term").select("term", "lang", "count").collect()
    places = {term: i for i, term in enumerate(sorted({r["term"] for r in rows}))}
    table = np.full((len(places), len(languages)), _SMOOTHING)
    for row in rows:
        table[places[row["term"]], languages.index(row["lang"])] += row["count"]
    return list(places), np.log(table / table.sum(axis=0)) if rows else table


def fit(docs: DataFrame, max_words: int = 100_000, max_grams: int = 20_000) -> Model:
    """Learn from every row with a non-null ``lang``; null texts teach nothing.

    Words and n-grams are counted over all of them.  The model holds the
    ``max_words`` most frequent words and ``max_grams`` n-grams of each length,
    which bounds what is collected and broadcast, whatever the data.  N-grams are
    counted in the words found, not in the texts again.
    """
    found = term_counts(docs.where("lang IS NOT NULL").select("lang", "text"), ["lang"], lambda text: words_of(text.decode("utf-8", "ignore")))
    words = settled(found.groupBy("lang", "term").agg(F.sum("count").alias("count")))
    edged = words.select("lang", "count", F.concat(F.lit(_EDGE), "term", F.lit(_EDGE)).alias("word"), F.explode(F.lit(list(LENGTHS))).alias("n"))
    starts = F.sequence(F.lit(1), F.length("word") - F.col("n") + 1)
    grams = settled(edged.where("length(word) >= n").select("lang", "count", F.explode(F.transform(starts, lambda at: F.substring("word", at, F.col("n")))).alias("term"))
                    .groupBy("lang", "term").agg(F.sum("count").alias("count")))
    languages = tuple(sorted(r["lang"] for r in words.select("lang").distinct().collect()))
    total = lambda counts: counts.groupBy("term").agg(F.sum("count").alias("total"))
    place = F.row_number().over(Window.partitionBy(F.length("term")).orderBy(F.desc("total"), "term"))
    known, word_scores = _log_frequencies(words, total(words).orderBy(F.desc("total"), "term").limit(max_words), languages)
    parts, part_scores = _log_frequencies(grams, total(grams.where(F.col("term") != _EDGE)).withColumn("place", place).where(F.col("place") <= max_grams), languages)
    return Model(languages, {w.encode(): i for i, w in enumerate(known)}, {g: i for i, g in enumerate(parts, len(known))}, np.concatenate([word_scores, part_scores]))


def known_parts(model: Model, word: str) -> list[int]:
    """Rows of the n-grams of an unknown word, of the greatest length that has known ones; none if no letter is known."""
    edged = f"{_EDGE}{word}{_EDGE}"
    for n in LENGTHS:
        if found := [model.grams[g] for i in range(len(edged) - n + 1) if (g := edged[i:i + n]) in model.grams]:
            return found
    return []


def evidence(model: Model, words: list[bytes]) -> np.ndarray:
    """Summed log frequencies of the words in each language; an unknown word counts as the mean of its known n-grams."""
    rows, weights = [], []
    for word, times in Counter(words).items():
        if (row := model.words.get(word)) is not None:
            rows.append(row)
            weights.append(times)
        elif parts := known_parts(model, word.decode()):
            rows.extend(parts)
            weights.extend([times / len(parts)] * len(parts))
    return np.array(weights, dtype=float) @ model.scores[np.array(rows, dtype=np.int64)]


def predict(model: Model, text: str | None) -> tuple[str, float]:
    """The likeliest language of a text and its probability among those of the model."""
    if not text or not model.languages or not _LETTER.search(text):
        return "und", 0.0
    total = evidence(model, words_of(text))
    odds = np.exp(total - total.max())
    return model.languages[int(total.argmax())], float(1 / odds.sum())


def with_language(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred``, the likeliest language of each whole ``text``, and its probability ``lang_score``.

    A text that is null or has no letter is ``und`` with score 0, as is every text
    if the model has learned nothing.  Equally likely languages go to the first by
    name.  Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batch) -> dict:
        names, scores = zip(*[predict(shared.value, text) for text in batch.column("text").to_pylist()])
        return {"lang_pred": names, "lang_score": scores}

    return add_columns(docs, scored, "lang_pred string, lang_score double")
