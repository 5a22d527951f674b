"""Documents to training tokens: filter, deduplicate, cut repeats, mix and encode.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is
written as Parquet before the next one reads it; all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import bpe, classify, mixing, repeats, simhash
from tidemark.session import work_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier scores below ``classify.GOOD_FROM``; it learns from the folder's labels."""
    model = classify.quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return classify.with_scores(docs.select(*COLUMNS), model, "quality").where(F.col("quality") >= classify.GOOD_FROM).select(*COLUMNS)


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the smallest doc_id and, if that is repeated, the first text in order.

    Rows with a null doc_id take part under a number made from their text, above
    the usual ids: they stay if no other row is like them, and keep their null.
    """
    unnamed = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    keyed = docs.select(*COLUMNS).withColumn("named", F.col("doc_id").isNotNull()).withColumn("doc_id", F.coalesce("doc_id", unnamed))
    groups = simhash.near_duplicates(keyed, shingle_words=3, max_bits=3)
    first = keyed.join(groups.where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi").withColumn(
        "place", F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("named"), "text", "source", "lang", "n_chars")))
    return first.where("place = 1").withColumn("doc_id", F.when(F.col("named"), F.col("doc_id"))).select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document holds; documents left without words go."""
    kept = repeats.without_repeats(docs.select(*COLUMNS), window=50)
    return kept.where("n_words > n_removed").withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet tempered shares of all tokens; those of small labels may be repeated."""
    return mixing.mixed(docs.select(*COLUMNS)).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.with_tokens_and_text(docs.select("doc_id", "source", "lang", "text"), path)
    return encoded.select("doc_id", "source", "lang", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), "text")


STAGES = [
    ("quality classifier", keep_quality),
    ("SimHash near-dedup", keep_first_copies),
    ("substring dedup", cut_repeats),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``, each written to and read back from the shared checkpoint folder."""
    docs, root = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
