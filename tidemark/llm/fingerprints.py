"""Document fingerprints that add up: a multiset hash over paragraphs, in Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sums of 32-bit hashes of whole paragraphs, and of signed counts of their word pairs.
HASH_LANES, COUNT_LANES = 8, 256
_MODULUS = 1 << 32
_BLANK = r"[\x20\x09-\x0D]+"


def with_fingerprints(docs: DataFrame, text: str = "text", key: str = "doc_id", within: tuple[str, ...] = ()) -> DataFrame:
    """``key`` and ``lanes`` of every text: a wide vector that is the sum of its paragraphs' vectors.

    Each lane is a sum modulo 2**32.  The first eight add hashes of each whole
    paragraph (a line), so two texts agree in them exactly if they hold the same paragraphs,
    in any order.  The other lanes add +1 or -1 for each
    pair of neighbouring words of the paragraph, so vectors of texts that
    share much text point the same way.  Because all lanes are sums, a
    paragraph is inserted or deleted by ``added`` or ``removed`` without
    reading the rest of the document.  Null and empty texts have one empty
    paragraph.  A repeated key is one document with all the paragraphs.

    ``within`` names columns that are the same for all rows of a key; they are
    returned too.  If ``docs`` is partitioned by them, nothing is shuffled.
    """
    paragraphs = docs.select(*within, F.col(key).alias("key"), F.explode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("p"))
    words = paragraphs.select(*within, "key", "p", F.split("p", _BLANK).alias("w"))
    # Element 0 is the paragraph itself; the others are its word pairs.
    elements = words.select(*within, "key", F.explode(F.arrays_zip(
        F.concat(F.array(F.lit(None).cast("string")), F.col("w")).alias("a"),
        F.concat(F.array("p"), F.slice("w", 2, F.size("w")), F.array(F.lit("\n"))).alias("b"))).alias("e"))
    whole = F.col("e.a").isNull()
    hashed = elements.select(
        *within, "key", whole.alias("whole"),
        *[F.when(whole, F.xxhash64(F.lit(i), "e.b")).alias(f"h{i}") for i in range(HASH_LANES // 2)],
        F.when(~whole, F.xxhash64("e.a", "e.b")).alias("pair"))
    # Lanes are summed eight at a time: block 0 has the hashes, the others the counts.
    low = [F.col(f"h{i}").bitwiseAND(F.lit(_MODULUS - 1)) for i in range(HASH_LANES // 2)]
    high = [F.shiftrightunsigned(f"h{i}", 32) for i in range(HASH_LANES // 2)]
    sign = F.when(F.col("pair") < 0, -1).otherwise(1)
    lane = F.col("pair").bitwiseAND(F.lit(COUNT_LANES - 1)).cast("int")
    block = F.when(F.col("whole"), 0).otherwise(1 + F.floor(lane / HASH_LANES).cast("int"))
    sums = [F.sum(F.when(F.col("whole"), x).when(lane % HASH_LANES == i, sign).otherwise(0)).alias(f"s{i}") for i, x in enumerate(low + high)]
    blocks = hashed.groupBy(*within, "key", block.alias("block")).agg(*sums).select(
        *within, "key", "block", F.array(*[F.pmod(F.col(f"s{i}"), F.lit(_MODULUS)) for i in range(HASH_LANES)]).alias("sums"))
    found = blocks.groupBy(*within, "key").agg(F.map_from_entries(F.collect_list(F.struct("block", "sums"))).alias("found"))
    nothing = F.array_repeat(F.lit(0).cast("long"), HASH_LANES)
    every = F.transform(F.sequence(F.lit(0), F.lit(COUNT_LANES // HASH_LANES)), lambda i: F.coalesce(F.col("found")[i], nothing))
    return found.select(*within, F.col("key").alias(key), F.flatten(every).alias("lanes"))


def added(a: Column, b: Column) -> Column:
    """Lanes of the paragraphs of both."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x + y, F.lit(_MODULUS)))


def removed(a: Column, b: Column) -> Column:
    """Lanes of ``a`` without the paragraphs of ``b``, which it must hold."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x - y, F.lit(_MODULUS)))


def as_text(lanes: Column) -> Column:
    """Fixed-width hexadecimal form, eight digits for each lane."""
    return F.lower(F.array_join(F.transform(lanes, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """1 for equal lanes, else the cosine of the two texts' signed counts, 0 at least: about the share of word pairs in common."""
    signed = lambda v: F.when(v >= _MODULUS // 2, v - _MODULUS).otherwise(v).cast("double")
    counts = lambda lanes: F.slice(lanes, HASH_LANES + 1, COUNT_LANES)

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(counts(x), counts(y), lambda u, v: signed(u) * signed(v)), F.lit(0.0), lambda total, v: total + v)

    size = F.sqrt(dot(a, a) * dot(b, b))
    return F.when(a == b, 1.0).when(size > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), dot(a, b) / size))).otherwise(0.0)
