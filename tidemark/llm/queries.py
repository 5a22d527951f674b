"""The corpus operators applied to the tables in a folder; each takes ``(spark, folder)``."""

from __future__ import annotations

import hashlib
import math
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import bpe, classify, divergence, extract, fingerprints, interactions, language, mixing, repeats, search, simhash, warc
from tidemark.llm.frames import map_batches, settled
from tidemark.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every page and its length in code points."""
    found = extract.main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def _scored(docs: DataFrame, model, threshold: float) -> DataFrame:
    scored = classify.with_scores(docs.select("doc_id", "text"), model, "score").select("doc_id", "score")
    return scored.select("doc_id", classify.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; 1 is predicted from ``classify.GOOD_FROM`` on."""
    docs = _table(spark, folder, "documents")
    return _scored(docs, classify.quality_model(docs, _table(spark, folder, "labels")), classify.GOOD_FROM)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; 1 is predicted from 0.3 on."""
    docs = _table(spark, folder, "documents")
    return _scored(docs, classify.toxicity_model(docs, _table(spark, folder, "labels")), 0.3)


def _ranges(ids: DataFrame, rows_per_range: int, most_knots: int = 10_000) -> Column:
    """Number of each ``doc_id``'s range; ranges ascend and hold about equally many rows, however the ids are spread.

    Up to ``most_knots`` quantiles of the ids are found; where each step between two holds more than
    ``rows_per_range`` rows, it is cut into equally wide ranges.  So there are as many ranges as the table needs.
    """
    count = ids.count() / rows_per_range
    steps = int(min(most_knots, count))
    if steps < 2:
        return F.lit(0)
    listed = lambda values, kind: F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")
    shares = listed([i / steps for i in range(steps + 1)], "double")
    knots = sorted(set(ids.agg(F.percentile_approx("doc_id", shares, 20 * steps)).first()[0]))
    known, cuts = listed(knots, "bigint"), math.ceil(count / steps)
    # Binary search for the number of knots up to the id.
    powers = F.array(*[F.lit(1 << k) for k in reversed(range(len(knots).bit_length()))])
    at = F.aggregate(powers, F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at))
    if cuts < 2:
        return at

    def cut(at: Column) -> Column:
        low, high = F.get(known, at - 1).cast("double"), F.get(known, at).cast("double")
        part = F.floor((F.col("doc_id").cast("double") - low) / (high - low) * cuts)
        return at.cast("long") * cuts + F.when(high > low, F.least(part, F.lit(cuts - 1))).otherwise(0)

    return F.transform(F.array(at), cut)[0]


def followed(docs: DataFrame, rows_per_range: int = 2_000, most_knots: int = 10_000) -> DataFrame:
    """Each document with the next by ascending doc_id, the last with the first.

    Columns: ``range``, ``place`` in it from 1, ``doc_id``, ``text``, ``next_id``, ``next_text`` and
    ``closes``, true for the last document of a range.  Rows without a doc_id have no place and are left out.

    Documents are sorted within ranges of ids that hold about equally many;
    only the first document of each range is passed on to the range before it,
    so no task sees all of them.
    """
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranged = rows.withColumn("range", _ranges(rows.select("doc_id"), rows_per_range, most_knots))
    heads = ranged.groupBy("range").agg(F.min(F.struct("doc_id", "text")).alias("head"))
    order = Window.orderBy("range")
    # One row of two numbers per range.
    successors = heads.select("range").select("range", F.coalesce(F.lead("range").over(order), F.min("range").over(Window.partitionBy())).alias("after"))
    after = successors.join(heads.withColumnRenamed("range", "after"), "after").select("range", "head")
    within = Window.partitionBy("range").orderBy("doc_id", "text")
    placed = ranged.select("*", F.row_number().over(within).alias("place"), F.lead(F.struct("doc_id", "text")).over(within).alias("next"))
    following = F.coalesce("next", "head")
    return placed.join(after, "range").select(
        "range", "place", "doc_id", "text", following["doc_id"].alias("next_id"), following["text"].alias("next_text"), F.col("next").isNull().alias("closes"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, of an edited copy that ends like the next document, and their likeness.

    Rows without a doc_id are left out, as no document comes next to them.
    """
    pairs = followed(_table(spark, folder, "documents"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    # The next document's fingerprint is that of its own row, except beyond the end of a range.
    rows = pairs.withColumn("edited", edited).select(
        "range", F.struct("place", "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256")).alias("doc"),
        F.array_compact(F.array("text", "edited", F.when(F.col("closes"), F.col("next_text")))).alias("versions"))
    versions = rows.select("range", "doc", F.posexplode("versions").alias("version", "text")).select("range", F.struct("doc", "version").alias("key"), "text")
    # All texts of a document are in the task of its range, so only the texts are shuffled, and once.
    lanes = fingerprints.with_fingerprints(versions, "text", "key", within=("range",))
    place, version = F.col("key.doc.place"), F.col("key.version")
    uses = F.array(F.struct(place.alias("place"), version.alias("version")), F.when(version == 0, F.struct((place - 1).alias("place"), F.lit(2).alias("version"))))
    used = lanes.select("range", "key.doc", "lanes", F.explode(F.array_compact(uses)).alias("use")).select("range", "use.place", "use.version", "doc", "lanes")
    own, changed, following = (F.max(F.when(F.col("version") == i, F.col("lanes"))).alias(name) for i, name in enumerate(("own", "changed", "following")))
    return used.groupBy("range", "place").agg(F.max(F.when(F.col("version") == 0, F.col("doc"))).alias("doc"), own, changed, following).where("place > 0").select(
        "doc.doc_id", "doc.n_chars", "doc.edited_sha256", fingerprints.as_text(F.col("own")).alias("fingerprint"), fingerprints.as_text(F.col("changed")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("changed")).alias("near_edited"), fingerprints.likeness(F.col("own"), F.col("following")).alias("near_next"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents sampled to tempered source, language and topic shares, with their probabilities."""
    return mixing.mixed(_table(spark, folder, "documents")).select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "weight")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of three-word shingles of every document and the group it is linked to by 3 bits or fewer."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back, with its payload's size and digest."""
    path = f"{work_dir(spark, 'warc')}/archives"
    warc.write_archives(_table(spark, folder, "pages"), path)
    number = lambda name: F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1)
    read = warc.read_archives(spark, path).select(
        number("record_id").cast("long").alias("page_id"), F.length("payload").cast("long").alias("size"), F.regexp_replace("digest", "^sha1:", "").alias("payload_digest"),
        F.col("type").alias("record_type"), F.when(F.col("refers_to").isNotNull(), number("refers_to")).cast("long").alias("refers_to"))
    read = settled(read)
    sizes = read.where("record_type = 'response'").select(F.col("page_id").alias("origin"), F.col("size").alias("payload_bytes"))
    return read.join(sizes, F.coalesce("refers_to", "page_id") == F.col("origin")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document.

    ``tokenizer`` is a byte-level BPE vocabulary file, by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def digested(vocabulary: bpe.Bpe, batch: pa.RecordBatch) -> dict:
        rows = []
        for text in batch.column("text").to_pylist():
            ids = vocabulary.encode(text or "").tolist()
            rows.append((len(ids), _sha256(",".join(map(str, ids)).encode()), _sha256(vocabulary.decode(ids).encode())))
        return dict(zip(("n_tokens", "ids_sha256", "decoded_sha256"), zip(*rows)))

    encoded = bpe.with_encoded(_table(spark, folder, "documents").select("doc_id", "text"), path, digested, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return encoded.drop("text")


def kept_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, those removed as repeats of an earlier one, and a digest of the kept ones."""
    kept = repeats.without_repeats(_table(spark, folder, "documents").select("doc_id", "text"), window=50)

    def digested(batch: pa.RecordBatch) -> dict:
        words = (b" ".join((t or "").encode("utf-8", "surrogatepass").split()) for t in batch.column("text").to_pylist())
        return {c: batch.column(c) for c in ("doc_id", "n_words", "n_removed")} | {"kept_sha256": [_sha256(w) for w in words]}

    return map_batches(kept, digested, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors with the highest inner product with every fiftieth vector."""
    return search.top_k(search.scaled(_table(spark, folder, "embeddings")), F.col("vec_id") % 50 == 0, k=5)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside a fixed fifth."""
    docs, held_out = _table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language.with_language(docs.select("doc_id", "text"), language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are, and the 50 terms that most set each source apart."""
    return divergence.source_divergence(_table(spark, folder, "documents"), min_docs=30, top=50)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language in each of their 120 orders, good and toxic documents counted apart."""
    documents = interactions.measured(_table(spark, folder, "documents"))
    judged = _table(spark, folder, "labels").where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = documents.join(judged, "doc_id", "left").select("row", F.coalesce("lang", F.lit("")).alias("part"), "good", "toxic")
    return interactions.filter_interactions(rows, interactions.text_filters(documents), losses=["good", "toxic"])
