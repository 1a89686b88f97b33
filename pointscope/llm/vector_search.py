"""Exact top-k search by inner product over an impact-ordered index.

Components are small integers. For a query, every distinct component value of the index is a
segment of postings whose impact is the query's component times that value. Segments are
processed by falling impact; a vector's score so far plus the most that its missing segments can
add bounds its final score. Processing stops once that bound proves that few vectors can still
be among the best, and those are scored exactly.

The index is built per shard of a fixed number of vectors, and queries meet the shards in blocks
of fixed size, so neither side is ever gathered or broadcast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
BLOCK_QUERIES = 2_048
#: Impacts at which bounds are checked, as shares of the query's largest impact.
_LEVELS = (-0.03, -0.1, -0.3)


class ImpactIndex:
    """Postings of one shard: per dimension, vectors in the order of their component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(vectors.T, self.order, axis=1).astype(float)
        # Room for the postings of one level, used anew by every query.
        self.ids, self.impacts = np.empty(vectors.size, np.int64), np.empty(vectors.size)

    def _reach(self, dimensions: np.ndarray, weights: np.ndarray, least: float) -> np.ndarray:
        """Per dimension, how many postings have an impact of at least ``least``."""
        reach = np.empty(len(dimensions), np.int64)
        for k, (d, weight) in enumerate(zip(dimensions, weights)):
            if weight > 0:
                reach[k] = self.values.shape[1] - np.searchsorted(self.values[d], np.ceil(least / weight))
            else:
                reach[k] = np.searchsorted(self.values[d], np.floor(least / weight), "right")
        return reach

    def possible(self, query: np.ndarray, k: int) -> np.ndarray:
        """Positions of vectors that may be among the ``k`` best; none of the best is missing."""
        size = len(self.vectors)
        used = np.flatnonzero(query)  # a zero component adds nothing whatever it meets
        if size <= 4 * k or not len(used):
            return np.arange(size)
        weights = query[used]
        top = float(np.abs(weights).max() * np.abs(self.values[:, [0, -1]]).max())
        # One number per vector holds its score and, in steps of ``unit``, its postings so far.
        unit = 2.0 ** np.ceil(np.log2(4 * top * len(used) + 4))
        total = np.zeros(size)
        done = np.zeros(len(used), np.int64)
        left = np.arange(size)
        for level in _LEVELS:
            reach = self._reach(used, weights, level * top)
            end = 0
            for d, a, b, weight in zip(used.tolist(), done.tolist(), reach.tolist(), weights.tolist()):
                segment = slice(size - b, size - a) if weight > 0 else slice(a, b)
                start, end = end, end + b - a
                self.ids[start:end] = self.order[d, segment]
                np.multiply(self.values[d, segment], weight, out=self.impacts[start:end])
            done = reach
            self.impacts[:end] += unit
            total += np.bincount(self.ids[:end], self.impacts[:end], size)
            if level <= 0:
                seen = np.rint(total / unit)
                bound = total - seen * unit + level * top * (len(used) - seen)
                leaders = np.argpartition(bound, size - k)[size - k :]
                left = np.flatnonzero(bound >= (self.vectors[leaders] @ query).min())
                if len(left) <= max(4 * k, size // 4):
                    break
        return left

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(positions, scores) that hold the ``k`` best and every tie with the last of them."""
        at = self.possible(query, k)
        scores = self.vectors[at] @ query
        if len(at) > k:
            best = scores >= np.partition(scores, len(at) - k)[len(at) - k]
            at, scores = at[best], scores[best]
        return at, scores


def quantised(vector: Column | str, scale: int = 64) -> Column:
    """floor(scale * component) for each component of a vector, as an array of longs.

    Null if the vector is null or holds a null, NaN or infinite component.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def top_k_inner_product(vectors: DataFrame, queries: Column, k: int, id_col: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Rows (query_id, rank, id, score): the ``k`` highest inner products of each query.

    ``vector`` holds arrays of integers whose inner products fit 53 bits; rows where it is null
    take no part. ``queries`` is the condition that a row is a query. A query never finds its own
    id, ties go to the smaller id, and with fewer than ``k`` other vectors all are returned. An id
    on several rows stands for one vector, the smallest. Missing trailing components count as 0.
    """
    rows = vectors.where(F.col(vector).isNotNull() & F.col(id_col).isNotNull())
    rows = rows.groupBy(F.col(id_col).alias("id")).agg(F.min(vector).alias("v"), F.max(queries).alias("is_query"))
    total = vectors.count()
    shards, blocks = -(-total // SHARD_ROWS) or 1, -(-vectors.where(queries).count() // BLOCK_QUERIES) or 1
    # Of equal vectors, only the smallest ids can be among the best of any query.
    equal = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    candidates = rows.select("id", "v", equal.alias("_n")).where(F.col("_n") <= k + 1)

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    candidates = candidates.select("id", "v", dealt(shards).alias("shard"), every(blocks).alias("block"))
    asked = rows.where("is_query").select("id", "v", dealt(blocks).alias("block"), every(shards).alias("shard"))

    def search(found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(found) and len(wanted):
            width = max(found["v"].map(len).max(), wanted["v"].map(len).max())
            index, ids = ImpactIndex(_matrix(found["v"], width)), found["id"].to_numpy()
            for own, query in zip(wanted["id"], _matrix(wanted["v"], width)):
                at, scores = index.search(query, k + 1)
                at, scores = at[ids[at] != own], scores[ids[at] != own]
                best = np.lexsort((ids[at], -scores))[:k]
                parts.append(pd.DataFrame({"query_id": own, "id": ids[at[best]], "score": scores[best]}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    near = candidates.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
