"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


def components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Smallest node reachable from each node that has an edge: columns ``node``, ``root``.

    ``edges`` has long columns ``a`` and ``b``; direction, repeats, loops and
    nulls don't matter.  Each round points every node's larger neighbours at
    its smallest one, then does the same for its smaller neighbours, until the
    graph is a set of stars; that takes about log(n) rounds even for long
    chains.  Minima aggregate before they join back, so a node with very many
    neighbours is split like any skewed join key.  Rounds are cut by
    checkpoints in the shared folder.
    """
    checkpoint_root(edges.sparkSession)
    stars = _downward(edges).checkpoint()
    before = None
    for _ in range(max_rounds):
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        stars = _downward(small).checkpoint()
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
