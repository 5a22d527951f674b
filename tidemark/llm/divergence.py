"""How the sources of each language differ in the words they use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import settled
from tidemark.llm.terms import letter_terms, term_counts

#: Terms on which one task compares all sources of a language.
_BLOCK_TERMS = 1_000
_PIECE = 512


def skyband(counts: np.ndarray, totals: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """Indices of the terms that fewer than ``k`` others dominate.

    A term dominates another with at most its count, at least its total and a
    later place.  In the order below no term comes before one that dominates it,
    and a term with k dominators has k in the skyband, so comparing each piece
    with the skyband so far and with itself finds all.
    """
    order, kept = np.lexsort((places, totals, -counts)), np.empty(0, np.int64)
    for at in range(0, len(order), _PIECE):
        piece = order[at:at + _PIECE]
        rivals = np.concatenate([kept, piece])
        beaten = ((counts[rivals] >= counts[piece, None]) & (totals[rivals] <= totals[piece, None]) & (places[rivals] < places[piece, None])).sum(axis=1)
        kept = np.concatenate([kept, piece[beaten < k]])
    return kept


def contenders(terms: DataFrame, k: int) -> DataFrame:
    """Rows of ``terms`` that can be among the first ``k`` of their group, judged within each partition.

    ``terms`` has ``lang``, ``source``, ``term``, ``count`` (in the group) and
    ``total`` (in the language).  A higher count and a lower total never lower a
    term's distinctness and ties go to the earlier term, so k dominators push a
    term out of the first k.  Rows are sorted by group, so a task holds the skyband
    of one group at a time.
    """
    def reduced(rows: pa.Table) -> pa.Table:
        places = np.empty(rows.num_rows, np.int64)
        places[pc.sort_indices(rows["term"].cast(pa.binary())).to_numpy()] = np.arange(rows.num_rows)
        return rows.take(skyband(rows["count"].to_numpy(), rows["total"].to_numpy(), places, k))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, None
        for batch in batches:
            keys = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))
            starts = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                part = pa.Table.from_batches([batch.slice(start, end - start)])
                if keys[start] == group:
                    part = pa.concat_tables([held, part])
                elif held is not None:
                    yield from held.combine_chunks().to_batches()
                group, held = keys[start], reduced(part)
        if held is not None:
            yield from held.combine_chunks().to_batches()

    return terms.sortWithinPartitions("lang", "source").mapInArrow(run, terms.schema)


def _share(count: str, total: str) -> Column:
    """Smoothed frequency in billionths, rounded down, plus one; exact for any count."""
    everything = f"greatest(1, CAST({total} AS decimal(19,0)) + 5 * CAST(n_terms AS decimal(18,0)))"  # 0 only where there is no term
    return F.expr(f"1 + (1000000000BD * (CAST({count} AS decimal(19,0)) + 5)) DIV {everything}")


def _distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum over all terms of the difference between the shares of two sources: ``lang``, ``a`` < ``b``, ``value``.

    Terms are dealt into blocks, and each task compares all sources of a
    language on the terms of one block, so only sums per block are shuffled.
    """
    block = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int")
    shares = terms.select("lang", block.alias("block"), "term", "source", "share")
    sources = groups.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", _share("0", "size").alias("unused"))

    def compare(shares: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.sort_values("source", ignore_index=True)
        table = np.tile(sources["unused"].to_numpy(np.int64), (shares["term"].nunique(), 1))
        table[pd.factorize(shares["term"])[0], pd.Index(sources["source"]).get_indexer(shares["source"])] = shares["share"]
        apart = [np.abs(table[:, i + 1:] - table[:, i:i + 1]).sum(axis=0) for i in range(len(sources))]
        first, second = np.triu_indices(len(sources), 1)
        names = sources["source"].to_numpy()
        lang = sources["lang"].iloc[0] if len(sources) else None
        return pd.DataFrame({"lang": lang, "a": names[first], "b": names[second], "value": np.concatenate([*apart, np.empty(0, np.int64)])})

    found = shares.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block")).applyInPandas(compare, "lang string, a string, b string, value long")
    return found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Per language and source: its distance to every other source, and the terms that set it apart.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty strings.  A
    language's terms are those that at least ``min_docs`` of its documents hold.
    Part ``pair`` lists the other sources of the language, most different first;
    part ``term`` the ``top`` terms that the source uses more than its language does.
    Equal values rank by item in UTF-8 order.  A language without terms has
    distances of 0; one with a single source has no pairs; repeated rows count each.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value`` (in billionths), ``rank``.
    """
    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # One exchange serves the sums per source and those per language, and each text is split once.
    by_source = term_counts(named, ["lang", "source"], letter_terms).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("count").alias("count"), F.sum("n_docs").alias("n_docs"))
    everywhere = Window.partitionBy("lang", "term")
    common = by_source.select("*", F.sum("count").over(everywhere).alias("total"), F.sum("n_docs").over(everywhere).alias("holders")).where(F.col("holders") >= min_docs)
    kept = settled(common.select("lang", "source", "term", "count", "total"))

    sizes = kept.groupBy("lang", "source").agg(F.sum("count").alias("size"))
    languages = kept.groupBy("lang", "term").agg(F.max("total").alias("total")).groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("total").alias("lang_size"))
    listed = named.select("lang", "source").distinct()
    blocks = F.greatest(F.lit(1), F.ceil(F.col("n_terms") / _BLOCK_TERMS)).cast("int")
    groups = settled(listed.join(sizes, ["lang", "source"], "left").join(languages, "lang", "left")
                     .fillna(0, ["size", "n_terms", "lang_size"]).withColumn("blocks", blocks))
    shared = kept.join(groups, ["lang", "source"]).withColumn("share", _share("count", "size"))

    apart = _distances(shared, groups)
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = apart.select("lang", both.alias("p"), "value").select("lang", "p.source", F.lit("pair").alias("part"), "p.item", "value")
    ahead = contenders(kept, top).join(groups, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (_share("count", "size") - _share("total", "lang_size")).alias("value")).where("value > 0")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, ahead)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))
