"""Hard negatives: for an anchor and a positive example, near vectors of other labels.

Vectors hang in a multiway tree. A node has split points, and each vector goes
to the one it is nearest to. For every split point and every sibling's subtree
the tree keeps the least and greatest distance between them. A search wants
scores within a window, which are distances within a ring around the anchor;
by the triangle inequality, the distances from the anchor to the split points
tell which subtrees cannot reach that ring. The vectors of the other leaves get
exact scores.

Inner products become distances by one more component, which gives all vectors
the same length. The tree is built from a bounded sample, so it fits on every
task; all vectors are dealt to its leaves, and large leaves are cut into blocks.
Leaves stay where they are: anchors are sent to them and stream past.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.config import stored

#: Split points of a node, levels of nodes, and vectors that the split points are chosen from.
BRANCHES = 12
LEVELS = 2
SAMPLE = 4096
#: Most vectors of a leaf that one block holds, and anchors that are scored together.
BLOCK = 4096
ANCHORS_AT_ONCE = 128
#: Distances are compared with this margin, far above their rounding errors.
MARGIN = 1e-3
#: Stands for a window without a bound; scores of whole-number vectors stay far below.
NO_BOUND = 1 << 60


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of equal width; missing components are zero."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


class SplitTree:
    """Split points in levels, and the ranges of distances from each one to its sibling subtrees."""

    def __init__(self, sample: np.ndarray, longest: float) -> None:
        self.longest = longest  # the greatest squared length of all vectors
        self.points = [self._spread(self._lifted(sample))[None]]
        for _ in range(1, LEVELS):
            homes = self.leaves(sample)
            children = [self._spread(self._lifted(sample[homes == leaf])) for leaf in range(self.leaf_count)]
            self.points.append(np.stack(children))
        self.near = [np.full((len(p), BRANCHES, BRANCHES), np.inf) for p in self.points]
        self.far = [np.full((len(p), BRANCHES, BRANCHES), -np.inf) for p in self.points]

    @property
    def leaf_count(self) -> int:
        return BRANCHES ** len(self.points)

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with one more component, so that all have the same length."""
        missing = np.maximum(self.longest - (vectors**2).sum(axis=1), 0)
        return np.hstack([vectors, np.sqrt(missing)[:, None]])

    def _spread(self, lifted: np.ndarray) -> np.ndarray:
        """Points far from each other: each next one is the farthest from those before. Few vectors repeat."""
        if not len(lifted):
            return np.zeros((BRANCHES, lifted.shape[1]))
        chosen, distance = [0], np.full(len(lifted), np.inf)
        while len(chosen) < BRANCHES:
            distance = np.minimum(distance, ((lifted - lifted[chosen[-1]]) ** 2).sum(axis=1))
            chosen.append(int(distance.argmax()))
        return lifted[chosen]

    def _distances(self, lifted: np.ndarray, level: int, nodes: np.ndarray) -> np.ndarray:
        """From each vector to the split points of its node."""
        out = np.empty((len(lifted), BRANCHES))
        for node in np.unique(nodes):
            rows, points = nodes == node, self.points[level][node]
            squares = (lifted[rows] ** 2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * lifted[rows] @ points.T
            out[rows] = np.sqrt(np.maximum(squares, 0))
        return out

    def leaves(self, vectors: np.ndarray, ranges: list | None = None) -> np.ndarray:
        """The leaf of each vector. ``ranges`` collects rows ``level, node, branch, near, far`` of the
        distances from all split points of a node to the vectors in one of its subtrees."""
        lifted, nodes = self._lifted(vectors), np.zeros(len(vectors), dtype=np.int64)
        for level in range(len(self.points)):
            distances = self._distances(lifted, level, nodes)
            below = nodes * BRANCHES + distances.argmin(axis=1)
            if ranges is not None:
                for child in np.unique(below):
                    rows = distances[below == child]
                    ranges.append((level, int(child) // BRANCHES, int(child) % BRANCHES, rows.min(axis=0).tolist(), rows.max(axis=0).tolist()))
            nodes = below
        return nodes

    def add_range(self, level: int, node: int, branch: int, near: list, far: list) -> None:
        self.near[level][node, :, branch] = np.minimum(self.near[level][node, :, branch], near)
        self.far[level][node, :, branch] = np.maximum(self.far[level][node, :, branch], far)

    def reachable(self, anchor: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The leaves that can hold a vector whose score with ``anchor`` is in one of the windows."""
        sides = (anchor**2).sum() + self.longest
        inner, outer = np.sqrt(np.maximum(sides - 2.0 * high, 0)) - MARGIN, np.sqrt(np.maximum(sides - 2.0 * low, 0)) + MARGIN
        query, nodes = np.append(anchor, 0.0), np.zeros(1, dtype=np.int64)
        for level, points in enumerate(self.points):
            distance = np.sqrt(((points[nodes] - query) ** 2).sum(axis=2))[:, :, None]
            least = np.maximum(self.near[level][nodes] - distance, distance - self.far[level][nodes]).max(axis=1)
            most = (distance + self.far[level][nodes]).min(axis=1)
            met = ((least[..., None] <= outer) & (most[..., None] >= inner)).any(axis=2)
            nodes = (nodes[:, None] * BRANCHES + np.arange(BRANCHES))[met]
        return nodes


class VectorIndex:
    """``vectors`` (``vec_id, label, vector`` with whole numbers) dealt to the leaves of a tree."""

    def __init__(self, vectors: DataFrame) -> None:
        length = F.aggregate("vector", F.lit(0).cast("double"), lambda total, x: total + x * x)
        size = vectors.agg(F.max(F.size("vector")).alias("width"), F.max(length).alias("longest")).first()
        self.width = width = size["width"] or 0
        sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()["vector"]
        self.tree = tree = SplitTree(_matrix(sample, width), size["longest"] or 0.0)

        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.assign(leaf=tree.leaves(_matrix(batch["vector"], width)))

        def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ranges: list = []
                tree.leaves(_matrix(batch["vector"], width), ranges)
                yield pd.DataFrame(ranges, columns=["level", "node", "branch", "near", "far"])

        self.vectors = stored(vectors.select("vec_id", "label", "vector").mapInPandas(deal, "vec_id bigint, label bigint, vector array<bigint>, leaf bigint"), "dealt_vectors")
        ranges = self.vectors.select("vector").mapInPandas(measure, "level int, node bigint, branch int, near array<double>, far array<double>")
        ends = [f(F.get(side, F.lit(i))).alias(f"{side}{i}") for side, f in (("near", F.min), ("far", F.max)) for i in range(BRANCHES)]
        # One row for each subtree of the tree, whose size is fixed.
        for row in ranges.groupBy("level", "node", "branch").agg(*ends).collect():
            tree.add_range(*row[:3], list(row[3 : 3 + BRANCHES]), list(row[3 + BRANCHES :]))
        counts = self.vectors.groupBy("leaf").count()
        self.blocks = {r["leaf"]: -(-r["count"] // BLOCK) for r in counts.collect()}

    def _visit(self, asked: DataFrame, k: int, same_label: bool, home: bool) -> DataFrame:
        """``anchor_id, asked, vec_id, score``: the ``k`` best vectors of each leaf and window, from the
        leaf that an anchor would hang in (``home``) or from all others in reach."""
        tree, width, blocks = self.tree, self.width, self.blocks

        def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                anchors = _matrix(batch["vector"], width)
                homes = tree.leaves(anchors)
                wanted = []
                for anchor, own, low, high in zip(anchors, homes, batch["low"], batch["high"]):
                    leaves = [own] if home else [x for x in tree.reachable(anchor, np.asarray(low), np.asarray(high)) if x != own]
                    wanted.append([int(x) for x in leaves if x in blocks])
                yield batch.assign(leaf=wanted)

        fields = "anchor_id bigint, label bigint, vector array<bigint>, low array<bigint>, high array<bigint>"
        routed = asked.mapInPandas(route, f"{fields}, leaf array<bigint>").withColumn("leaf", F.explode("leaf"))
        count = F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair])[F.col("leaf")] if blocks else F.lit(1)
        anchors = routed.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), count.cast("bigint") - 1)))
        block = F.pmod(F.xxhash64("vec_id"), count.cast("bigint"))
        none = F.lit(None).cast("array<bigint>")
        held = self.vectors.select(
            "leaf", block.alias("block"), F.lit(False).alias("asks"), F.col("vec_id").alias("id"), "label", "vector", none.alias("low"), none.alias("high")
        )
        asking = anchors.select("leaf", "block", F.lit(True).alias("asks"), F.col("anchor_id").alias("id"), "label", "vector", "low", "high")
        # In each partition the vectors of a block come first, then the anchors that visit it.
        meeting = held.unionByName(asking).repartition("leaf", "block").sortWithinPartitions("leaf", "block", "asks", "id")

        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            here, parts, candidates = None, [], None
            for batch in batches:
                for (leaf, at, asks), rows in batch.groupby(["leaf", "block", "asks"], sort=True):
                    if here != (leaf, at):
                        here, parts = (leaf, at), []
                    if not asks:
                        parts.append((rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], width)))
                        candidates = None
                    elif parts:
                        if candidates is None:
                            candidates = tuple(np.concatenate(x) for x in zip(*parts))
                        for first in range(0, len(rows), ANCHORS_AT_ONCE):
                            yield _best(rows.iloc[first : first + ANCHORS_AT_ONCE], *candidates, k, same_label)

        return meeting.mapInPandas(score, "anchor_id bigint, asked int, vec_id bigint, score bigint")

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """``anchor_id, asked, rank, vec_id, score``: the ``k`` highest scores in each window of an anchor.

        ``anchors`` has ``anchor_id, label, vector`` and the bounds ``low`` and
        ``high`` of its windows, both inclusive; ``asked`` is a window's place.
        Candidates share the anchor's label or, if not ``same_label``, have
        another one. The first leaf raises the lower bounds for all others.
        """
        first = stored(self._visit(anchors, k, same_label, home=True), "home_scores")
        kth = _ranked(first, k).where(F.col("rank") == k).groupBy("anchor_id").agg(
            F.map_from_entries(F.collect_list(F.struct("asked", "score"))).alias("reached")
        )
        raised = F.transform("low", lambda low, i: F.greatest(low, F.coalesce(F.element_at("reached", i), low)))
        rest = anchors.join(kth, "anchor_id", "left").select("anchor_id", "label", "vector", raised.alias("low"), "high")
        return _ranked(first.unionByName(self._visit(rest, k, same_label, home=False)), k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("anchor_id", "asked").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _best(anchors: pd.DataFrame, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, k: int, same_label: bool) -> pd.DataFrame:
    """The ``k`` best candidates of one block for each anchor and window; ``ids`` rise."""
    # Products of whole numbers are exact in doubles up to 2^53.
    scores = (_matrix(anchors["vector"], vectors.shape[1]) @ vectors.T).astype(np.int64)
    able = ((anchors["label"].to_numpy()[:, None] == labels) == same_label) & (anchors["id"].to_numpy()[:, None] != ids)
    # The place breaks ties, so that no two candidates are equal.
    order, out = scores * len(ids) - np.arange(len(ids)), []
    lows, highs = list(anchors["low"]), list(anchors["high"])
    for asked in range(max(map(len, lows), default=0)):
        low, high = (np.array([x[asked] if asked < len(x) else none for x in ends])[:, None] for ends, none in ((lows, 1), (highs, 0)))
        value = np.where(able & (scores >= low) & (scores <= high), order, -NO_BOUND * 2)
        best = np.argpartition(-value, min(k, len(ids)) - 1, axis=1)[:, :k]
        row, column = np.nonzero(np.take_along_axis(value, best, axis=1) > -NO_BOUND * 2)
        at = best[row, column]
        out.append(pd.DataFrame({"anchor_id": anchors["id"].to_numpy()[row], "asked": asked, "vec_id": ids[at], "score": scores[row, at]}))
    return pd.concat(out) if out else pd.DataFrame({"anchor_id": [], "asked": [], "vec_id": [], "score": []}, dtype="int64")


def labelled_vectors(table: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``vec_id, label, vector`` with each component x as floor(``scale`` * x), stored once.

    Rows without an id, a label or a vector, and vectors that hold nulls,
    infinities or NaN, are left out. Of rows that share an id, the smallest one
    by label and vector counts.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    rows = table.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & usable)
    one = rows.groupBy(F.col(id_col).cast("bigint").alias("vec_id")).agg(F.min(F.struct(F.col(label_col).cast("bigint").alias("label"), scaled.alias("vector"))).alias("row"))
    return stored(one.select("vec_id", "row.label", "row.vector"), "labelled_vectors")


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the ``positives`` other vectors of its label with
    the highest inner products. The hard negatives of a pair are the
    ``negatives`` vectors of other labels with the highest scores among those
    between ``least_percent`` and ``most_percent`` of the positive's score; a
    negative positive score has none. Ties go to the smaller id; fewer
    candidates are all returned. Vectors of unequal length count as filled up
    with zeros.
    """
    index = VectorIndex(vectors)
    anchors = vectors.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    every = lambda bound: F.array(F.lit(bound).cast("bigint"))
    found = index.search(anchors.withColumns({"low": every(-NO_BOUND), "high": every(NO_BOUND)}), positives, same_label=True)
    listed = F.array_sort(F.collect_list(F.struct("rank", F.col("vec_id").alias("id"), "score")))
    pairs = stored(found.groupBy("anchor_id").agg(listed.alias("positives")), "positives")
    hundredths = lambda x: ((x - F.pmod(x, F.lit(100).cast("bigint"))) / 100).cast("bigint")
    share = lambda percent, up: F.transform("positives.score", lambda s: hundredths(s * percent + up))
    windows = anchors.join(pairs, "anchor_id").select("anchor_id", "label", "vector", share(least_percent, 99).alias("low"), share(most_percent, 0).alias("high"))
    near = index.search(windows, negatives, same_label=False).join(pairs, "anchor_id")
    positive = F.get("positives", F.col("asked"))
    return near.select(
        "anchor_id", positive["id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), positive["score"].alias("positive_score"), F.col("score").alias("negative_score")
    )
