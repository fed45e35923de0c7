"""Exact search for the largest inner products with an impact-ordered index.

Vectors of whole numbers are cut into blocks.  In a block, each dimension has
posting segments: the vectors whose component lies in the same range.  For a
query every segment has an impact, the most that it can add to a score, and
segments are processed by descending impact.  At any time the sums so far and
the impacts to come bound every vector's score, so vectors that cannot reach
the best scores known are ruled out with proof, and the others are scored
exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Vectors, and queries, that one task call holds.
BLOCK, QUERIES = 16_384, 4_096
# Components in the same range of this width share a segment.
RANGE = 32
# After these shares of a query's segments, bounds are compared with the best scores.
CHECKS = (0.4, 0.7, 1.0)
# Scoring this share of a block exactly is cheaper than going on.
FEW = 1 / 50
# Queries whose sums are worked out together.
TOGETHER = 64


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; NULL for vectors that are or hold NULL, or are not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class Block:
    """The posting segments of some vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], vectors[order]
        levels = self.vectors // RANGE
        segments = [np.unique(column, return_inverse=True) for column in levels.T]
        self.low = np.concatenate([level for level, _ in segments]) * RANGE
        self.dimension = np.repeat(np.arange(len(segments)), [len(level) for level, _ in segments])
        self.firsts = np.flatnonzero(np.diff(self.dimension, prepend=-1))
        # Row s marks the vectors in segment s.
        self.postings = np.zeros((len(self.low), len(self.ids)), np.float32)
        for first, (_, of) in zip(self.firsts, segments, strict=True):
            self.postings[first + of, np.arange(len(self.ids))] = 1

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and scores of the ``k`` best vectors but its own: by score, then by smaller id."""
        weight = queries[:, self.dimension]
        impact = np.where(weight > 0, weight * (self.low + RANGE - 1), weight * self.low)
        least = np.minimum.reduceat(impact, self.firsts, axis=1)
        gain = impact - least[:, self.dimension]
        place = np.argsort(np.argsort(-gain, axis=1, kind="stable"), axis=1)
        # Whole numbers below 2^24 are exact in single precision.
        largest = (np.maximum.reduceat(gain, self.firsts, axis=1) + np.abs(least)).sum(axis=1).max()
        exact = np.float32 if largest < 1 << 24 else np.float64
        sums = np.zeros((len(queries), len(self.ids)), exact)
        found: list = [None] * len(queries)
        left, start = np.arange(len(queries)), 0
        for share in CHECKS:
            stop = int(np.ceil(share * len(self.low)))
            due = (place[left] >= start) & (place[left] < stop)
            sums[left] += (gain[left] * due).astype(exact) @ self.postings
            # What each dimension can still add to a vector not yet seen in it.
            ahead = np.maximum.reduceat(gain[left] * (place[left] >= stop), self.firsts, axis=1).sum(axis=1)
            open_ = []
            for query, most in zip(left, ahead + least[left].sum(axis=1), strict=True):
                bound, other = sums[query] + float(most), self.ids != own[query]
                best = np.argpartition(-bound, k)[: k + 1] if len(bound) > k + 1 else np.arange(len(bound))
                known = np.sort(self.vectors[best[other[best]]] @ queries[query])[::-1][:k]
                enough = known[-1] if len(known) == k else -np.inf
                possible = np.flatnonzero((bound >= enough) & other)
                if stop < len(self.low) and len(possible) > max(k, FEW * len(bound)):
                    open_.append(query)
                    continue
                scores = self.vectors[possible] @ queries[query]
                top = np.lexsort((self.ids[possible], -scores))[:k]
                found[query] = self.ids[possible[top]], scores[top]
            left, start = np.array(open_, np.int64), stop
            if not open_:
                break
        return found


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    rows = np.zeros((len(column), width), np.int64)
    for row, vector in zip(rows, column, strict=True):
        row[: len(vector)] = vector.values.to_numpy()
    return rows


def largest_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` vectors of largest inner product.

    Both tables hold ``vec_id, vector`` (whole numbers); rows with a NULL
    vector take no part, and a query is not compared with its own id.  Equal
    scores rank by smaller ``vec_id``.  With fewer than ``k`` vectors all are
    returned.  Components that a shorter vector lacks count as 0.  Blocks of
    queries meet blocks of vectors in tasks of bounded size, and only the best
    ``k`` of each leave them.
    """
    queries, vectors = (df.where("vector is not null").select("vec_id", "vector") for df in (queries, vectors))
    blocks, groups = (df.count() // size + 1 for df, size in ((vectors, BLOCK), (queries, QUERIES)))

    def placed(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        here = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own)
        return df.select("vec_id", "vector", here, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def meet(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 3]
        if len(asked) and len(held):
            width = max(1, *(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (asked, held)))
            block = Block(held["vec_id"].to_numpy(), _matrix(held["vector"], width))
            names, rows = asked["vec_id"].to_numpy(), _matrix(asked["vector"], width)
            for at in range(0, len(names), TOGETHER):
                some = names[at : at + TOGETHER]
                for query_id, (ids, scores) in zip(some, block.search(rows[at : at + TOGETHER], some, k), strict=True):
                    found.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    asked = placed(queries, "queries", groups, "block", blocks).groupBy("queries", "block")
    held = placed(vectors, "block", blocks, "queries", groups).groupBy("queries", "block")
    best = asked.cogroup(held).applyInArrow(meet, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` nearest of all embeddings to each whose id is divisible by ``every``."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return largest_products(vectors.where(F.col("vec_id") % every == 0), vectors, k)
