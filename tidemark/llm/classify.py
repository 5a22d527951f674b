"""Quality and toxicity scores of whole documents, learned from labelled ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import add_columns, column, settled
from tidemark.llm.subword import Features, Model, score, train

#: Upper and lower case and word repetition tell junk from prose.
QUALITY = Features(lower=False, repeats=True)
#: Documents are good from this quality score on.
GOOD_FROM = 0.7
#: Abuse is spelled in any case; a stuttered word counts once.
TOXICITY = Features(collapse=True)


def held_out(id_column: Column) -> Column:
    """The fixed quarter of ids whose labels no model may learn from."""
    return F.crc32(id_column.cast("string")) % 4 == 2


def fit(docs: DataFrame, labels: DataFrame, label: str, features: Features, positives: int, negatives: int,
        max_chars: int = 200_000, positive_share: float | None = None, total_chars: int = 100_000_000) -> Model:
    """Train on a bounded sample of the labelled documents that are not held out.

    The sample has at most ``positives`` documents of label 1 and ``negatives``
    of label 0, those whose hashed ids come first, so it is the same on every
    run.  Only its ids are broadcast, and only its texts reach Spark's driver, at most
    ``total_chars`` characters of them.  Longer texts than ``max_chars`` are left
    out of training (never out of scoring).  One job finds the sample, however
    many partitions the documents have.
    Rows with a null id or label teach nothing; without labels every score is 0.5.
    """
    known = labels.select(column("doc_id").alias("doc_id"), column(label).cast("int").alias("label")).where(
        F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    first = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
             for value, n in ((1, positives), (0, negatives))]
    ids = F.broadcast(first[0].unionByName(first[1]))
    texts = settled(docs.select("doc_id", "text").where(F.length("text") <= max_chars).join(ids, "doc_id").select("doc_id", "label", "text"))
    taken, room = [], total_chars
    for doc_id, size in texts.select("doc_id", F.length("text")).orderBy(F.xxhash64("doc_id"), "doc_id").collect():
        room -= size
        if room < 0:
            break
        taken.append(doc_id)
    if room < 0:
        texts = texts.join(F.broadcast(docs.sparkSession.createDataFrame([(i,) for i in taken], texts.select("doc_id").schema)), "doc_id", "left_semi")
    # Sorted, so that training does not depend on how rows arrive.
    rows = sorted((r.doc_id, r.label, r.text) for r in texts.collect())
    return train([r[2] for r in rows], [r[1] for r in rows], features, positive_share=positive_share)


def with_scores(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``docs`` and the model's probability of label 1 for each whole text (null counts as empty).

    An existing column called ``name`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one number per table row, whatever the data
    return add_columns(docs, lambda batch: {name: score(shared.value, batch.column("text").to_pylist())}, f"`{name}` double")


def quality_model(docs: DataFrame, labels: DataFrame, positives: int = 1500, negatives: int = 1500) -> Model:
    """Model of ``labels.quality``; see ``fit`` for the sample."""
    return fit(docs, labels, "quality", QUALITY, positives, negatives)


def toxicity_model(docs: DataFrame, labels: DataFrame, positives: int = 1500, negatives: int = 4500) -> Model:
    """Model of ``labels.toxic``; clean documents vary more, so the sample holds more of them."""
    return fit(docs, labels, "toxic", TOXICITY, positives, negatives, positive_share=0.3)
