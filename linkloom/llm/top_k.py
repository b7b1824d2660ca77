"""Exact top-k search by inner product over sorted lists.

Every vector component has a list of all vectors sorted by that component. A
query reads its lists from their best ends in step. After a first stretch the
most promising vectors are scored in full, which gives a lower bound for the
k-th best score. The last value read from each list bounds what is still
unread, so reading goes on until no unread vector can reach that bound. What
was read of a vector, plus the last values of the lists it has not turned up
in, bounds its score from above; the vectors that can still qualify get their
exact scores. Vectors and queries are dealt out in blocks, so memory stays
bounded and every query meets every vector once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.config import stored

#: Vectors, and queries, that one task handles together.
VECTOR_BLOCK = 65_536
QUERY_BLOCK = 128
#: Part of each list that is read before the first vectors are scored, and how many of them.
FIRST_STRETCH = 1 / 24
PROMISING = 64


class SortedLists:
    """A block of integer vectors with a rising list of them for every component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors.T, axis=1, kind="stable")
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)

    def _read(self, weights: np.ndarray, depth: int) -> tuple[np.ndarray, int]:
        """Read ``depth`` entries of every list from its best end: by how much the entries of each vector
        exceed the last values read, and the sum of those last values. Both together bound its score."""
        n, rest = len(self.ids), 0
        excess = np.zeros(n, dtype=np.int64)
        for component in np.flatnonzero(weights).tolist():
            weight = int(weights[component])
            part, last = (slice(n - depth, n), n - depth) if weight > 0 else (slice(0, depth), depth - 1)
            values = self.values[component]
            # A vector stands in each list once, so the indices of one update never repeat.
            excess[self.order[component, part]] += (values[part] - values[last]) * weight
            rest += weight * int(values[last])
        return excess, rest

    def _unread_bound(self, weights: np.ndarray, depth: int) -> int:
        """The highest score of a vector that is not among the first ``depth`` entries of any list."""
        return int((weights * np.where(weights < 0, self.values[:, depth - 1], self.values[:, -depth])).sum())

    def top(self, query_id: int, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors other than the query's own, ties to the smaller id."""
        n, own = len(self.ids), self.ids == query_id
        k = min(k, n - int(own.sum()))
        if k <= 0:
            return self.ids[:0], self.ids[:0]
        excess, _ = self._read(weights, max(1, int(n * FIRST_STRETCH)))
        excess[own] = -1
        some = min(n - int(own.sum()), max(k, PROMISING))
        kth = np.sort(self.vectors[np.argpartition(excess, n - some)[n - some:]] @ weights)[-k]
        low, high = 1, n  # the smallest depth at which no unread vector reaches kth
        while low < high:
            depth = (low + high) // 2
            low, high = (low, depth) if self._unread_bound(weights, depth) < kth else (depth + 1, high)
        excess, rest = self._read(weights, low)
        able = np.flatnonzero((excess + rest >= kth) & ~own)
        exact = self.vectors[able] @ weights
        best = np.lexsort((self.ids[able], -exact))[:k]
        return self.ids[able][best], exact[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int, vector_block: int = VECTOR_BLOCK, query_block: int = QUERY_BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` vectors with the highest inner product.

    Both inputs hold ``vec_id`` and ``vector``, an array of integers of one
    length without nulls. A query's own id is no candidate; ties go to the
    smaller id; a query with fewer than ``k`` candidates gets them all.
    """
    blocks = lambda df, size: max(1, -(-df.count() // size))
    n, m = blocks(vectors, vector_block), blocks(queries, query_block)
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = vectors.select("vec_id", "vector", block(n).alias("part"), every(m).alias("query_part"))
    asked = queries.select("vec_id", "vector", every(n).alias("part"), block(m).alias("query_part"))

    def search(candidates: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(questions):
            lists = SortedLists(candidates["vec_id"].to_numpy(), np.stack(candidates["vector"]).astype(np.int64))
            for query_id, vector in zip(questions["vec_id"], questions["vector"]):
                ids, scores = lists.top(query_id, np.asarray(vector, dtype=np.int64), k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    keys = ["part", "query_part"]
    best = dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(table: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, vector`` with each component x as floor(``scale`` * x), stored once.

    Rows without an id or a vector, and vectors that hold nulls, infinities or
    NaN, are left out, as they have no score.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    rows = table.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable)
    return stored(rows.select(F.col(id_col).alias("vec_id"), scaled.alias("vector")), "vectors")
