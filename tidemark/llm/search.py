"""Exact top-k search by inner product with one KD-tree per shard of vectors."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import add_columns, settled

_LEAF = 512
#: Components of the sample that regions are fitted on, and of the boxes around them.
_SAMPLE_NUMBERS, _BOX_NUMBERS = 1 << 21, 1 << 17
_TREE = ("ids", "vectors", "nodes", "low", "high")


class KdTree:
    """Integer vectors split at medians; every node knows the tight box around its vectors.

    Vectors lie in the order of the leaves, so a node is a range of them and
    the tree is five arrays, which ``stored`` turns into values of a table row.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, nodes: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.ids, self.vectors, self.nodes, self.low, self.high = ids, vectors, nodes, low, high

    @classmethod
    def built(cls, ids: np.ndarray, vectors: np.ndarray, leaf: int = _LEAF) -> KdTree:
        order, nodes, boxes = np.arange(len(ids)), [], []

        def split(begin: int, end: int) -> int:
            node, part = len(nodes), order[begin:end]
            rows = vectors[part]
            low, high = rows.min(0), rows.max(0)
            nodes.append([begin, end, 0, 0])
            boxes.append((low, high))
            axis = int((high - low).argmax())
            if len(part) > leaf and high[axis] > low[axis]:
                half = len(part) // 2
                order[begin:end] = part[np.argpartition(rows[:, axis], half)]
                nodes[node][2:] = split(begin, begin + half), split(begin + half, end)
            return node

        split(0, len(ids))
        return cls(ids[order], vectors[order], np.array(nodes), *map(np.array, zip(*boxes)))

    def stored(self) -> dict[str, bytes]:
        return {name: getattr(self, name).tobytes() for name in _TREE}

    @classmethod
    def restored(cls, row: dict[str, bytes], width: int) -> KdTree:
        whole = {name: np.frombuffer(row[name], np.int64).reshape(-1, *shape) for name, shape in (("ids", ()), ("nodes", (4,)))}
        return cls(**whole, **{name: np.frombuffer(row[name]).reshape(-1, width) for name in ("vectors", "low", "high")})

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, kth: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per query the ids and scores that can belong to its ``k`` best.

        Nodes are visited in order of the highest inner product their box
        allows and until that falls below the k-th best score known, which
        starts at ``kth`` (found in other shards).  Ties with it are kept.
        """
        bounds = highest_products(queries, self.low, self.high)
        for i, query in enumerate(queries):
            bound, least = bounds[i], kth[i]
            best_ids, best = np.empty(0, np.int64), np.empty(0)
            queue = [(-bound[0], 0)]
            while queue and -queue[0][0] >= least:
                _, node = heappop(queue)
                begin, end, left, right = self.nodes[node]
                if left:
                    heappush(queue, (-bound[left], left))
                    heappush(queue, (-bound[right], right))
                    continue
                ids, scores = self.ids[begin:end], self.vectors[begin:end] @ query
                good = np.flatnonzero((scores >= least) & (ids != query_ids[i]))
                if len(good):
                    best_ids, best = np.concatenate([best_ids, ids[good]]), np.concatenate([best, scores[good]])
                    if len(best) > k:
                        # Highest score first, then smallest id.
                        top = np.lexsort((best_ids, -best))[:k]
                        best_ids, best = best_ids[top], best[top]
                    if len(best) == k:
                        least = max(least, best.min())
            if len(best):
                yield i, best_ids, best


class Regions:
    """A complete binary tree of median splits that deals vectors into ``2**depth`` regions.

    It is fitted on a sample, which only decides how even the regions are: every
    vector has a region.
    """

    def __init__(self, axes: np.ndarray, values: np.ndarray):
        self.axes, self.values = axes, values

    @classmethod
    def fitted(cls, sample: np.ndarray, regions: int) -> Regions:
        inner = max(0, regions - 1)
        axes, values, parts = np.zeros(inner, np.int64), np.zeros(inner), [sample]
        for node in range(inner):
            rows = parts[node]
            if len(rows):
                axes[node] = (rows.max(0) - rows.min(0)).argmax()
                values[node] = np.median(rows[:, axes[node]])
            above = rows[:, axes[node]] >= values[node]
            parts += [rows[~above], rows[above]]
        return cls(axes, values)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), np.int64)
        for _ in range(len(self.axes).bit_length()):
            node = 2 * node + 1 + (vectors[np.arange(len(vectors)), self.axes[node]] >= self.values[node])
        return node - len(self.axes)


def highest_products(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Per query and box, a bound on the inner product with any vector in the box: the sum of each component's better corner."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


def promising(queries: np.ndarray, kth: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether each box can hold a vector that scores at least a query's ``kth`` best so far."""
    return highest_products(queries, low, high) >= kth[:, None]


def scaled(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``, each component times ``scale`` rounded down to an integer.

    Vectors that are null or hold a null, NaN or infinite component, and rows without an id, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).cast("array<double>").alias("vector"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, shard_rows: int = 1 << 15, query_rows: int = 1 << 13) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query vector, all exact.

    ``vectors`` has ``vec_id`` and integer-valued ``vector`` (see ``scaled``).
    Where lengths differ, missing components count as 0, so an empty vector
    scores 0 with every other.  Every vector but the query itself is a candidate; ties
    go to the smaller id.  Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Median splits, fitted on a sample of at most ``_SAMPLE_NUMBERS`` components,
    deal all vectors into regions.  Each region is dealt into shards of about
    ``shard_rows``, so one that holds many copies is shared out.  Each shard's tree
    is built once and stored, then searched for blocks of queries.  A first pass
    searches the query's own shard.  Its k-th score tells, by the box around each
    region, which regions can hold anything better; the second pass visits only
    their shards.
    Products of components below 2**20 in up to 8192 dimensions are exact.
    """
    stored = settled(vectors.withColumn("is_query", is_query))
    rows, asked, width = stored.agg(F.count("*"), F.count(F.when(F.col("is_query"), 1)), F.greatest(F.lit(1), F.max(F.size("vector")))).first()
    placed, blocks = settled(_dealt(stored, rows, width, shard_rows)), max(1, -(-asked // query_rows))
    trees = _trees(placed, width)
    queries = placed.where("is_query").withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"))
    no_bound = F.lit(float("-inf")).alias("kth")
    first = settled(_searched(trees, queries.select("shard", "block", "vec_id", "vector", no_bound), k, width))
    known = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("kth"))
    bounded = queries.join(known, queries.vec_id == known.query_id, "left").select("block", "vec_id", "vector", F.coalesce("kth", F.lit(float("-inf"))).alias("kth"), F.col("shard").alias("home"))
    found = first if rows <= shard_rows else first.unionByName(_searched(trees, _visits(trees, bounded, width), k, width))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def _dealt(stored: DataFrame, rows: int, width: int, shard_rows: int) -> DataFrame:
    """The vectors with their ``shard``: the region times 2**32 and a part of it."""
    # The boxes of all regions have at most ``_BOX_NUMBERS`` components, however many vectors there are.
    count = 1 << (max(1, min(_BOX_NUMBERS // width, rows // shard_rows)).bit_length() - 1)
    sample = _matrix(stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(1, _SAMPLE_NUMBERS // width)).select("vector").toArrow(), width) if count > 1 else np.empty((0, width))
    regions = Regions.fitted(sample, count)
    known = add_columns(stored, lambda batch: {"region": regions.of(_matrix(batch, width))}, "region long")
    parts = known.groupBy("region").agg(F.ceil(F.count("*") / shard_rows).alias("parts"))
    shard = F.shiftleft("region", 32) + F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    return known.join(F.broadcast(parts), "region").select("vec_id", "vector", "is_query", shard.alias("shard"))


def _visits(trees: DataFrame, queries: DataFrame, width: int) -> DataFrame:
    """Each query with every shard but its ``home`` of the regions that can hold one of its best."""
    shards = trees.select("shard", F.shiftright("shard", 32).alias("region"), F.arrays_zip("box_low", "box_high").alias("box"))
    corners = shards.select("region", F.posexplode("box").alias("at", "c")).groupBy("region", "at").agg(F.min("c.box_low").alias("low"), F.max("c.box_high").alias("high"))
    found = corners.orderBy("region", "at").toPandas()
    regions, low, high = found["region"].unique(), *(found[c].to_numpy().reshape(-1, width) for c in ("low", "high"))

    def reached(batch: pa.RecordBatch) -> dict:
        good = promising(_matrix(batch, width), batch.column("kth").to_numpy(), low, high)
        return {"region": [regions[row] for row in good]}

    sent = add_columns(queries, reached, "region array<long>").withColumn("region", F.explode("region"))
    return sent.join(shards.select("region", "shard"), "region").where("shard != home").select("shard", "block", "vec_id", "vector", "kth")


def _trees(placed: DataFrame, width: int) -> DataFrame:
    """The tree of each shard and the box around it, one row each."""
    def build(key: tuple, rows: pa.Table) -> pa.Table:
        built = KdTree.built(rows["vec_id"].to_numpy(), _matrix(rows, width))
        tree, box = built.stored(), {"box_low": [built.low[0]], "box_high": [built.high[0]]}
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int64())} | {name: pa.array([tree[name]], pa.binary()) for name in _TREE} | box)

    fields = ", ".join(f"{name} binary" for name in _TREE)
    return settled(placed.select("shard", "vec_id", "vector").groupBy("shard").applyInArrow(build, f"shard long, {fields}, box_low array<double>, box_high array<double>"))


def _searched(trees: DataFrame, queries: DataFrame, k: int, width: int) -> DataFrame:
    """Each shard's best candidates for each query sent to it."""
    def search(key: tuple, shard: pa.Table, asked: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if shard.num_rows and asked.num_rows:
            tree, ids = KdTree.restored(shard.to_pylist()[0], width), asked["vec_id"].to_numpy()
            out += [(np.full(len(found), ids[i]), found, scores) for i, found, scores in tree.search(ids, _matrix(asked, width), k, asked["kth"].to_numpy())]
        return pa.table([np.concatenate(x) for x in zip(*out)], names=["query_id", "vec_id", "score"])

    blocks = queries.select("shard", "block").distinct()
    asked = queries.toDF("to_shard", "to_block", "vec_id", "vector", "kth")
    sent = trees.select("shard", *_TREE).join(blocks, "shard")
    return sent.groupBy("shard", "block").cogroup(asked.groupBy("to_shard", "to_block")).applyInArrow(search, "query_id long, vec_id long, score double")


def _matrix(table: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` components, shorter ones filled up with zeros."""
    lists = table["vector"]
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    filled = np.zeros((len(lists), width))
    filled[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return filled
