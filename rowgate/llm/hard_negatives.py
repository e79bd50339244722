"""Hard negatives: for an anchor and a row like it, the rows of other labels that score closest below.

A score is an inner product.  With one more component that brings all
candidates to the same norm, they lie on a sphere, where the inner product
with any anchor falls with the angle.  Cover trees over that sphere hold
groups of candidates within ever smaller angles; a group's centre and radius
bound the scores of all its members.  A search opens the group with the
highest bound first, skips groups that lie outside the wanted window of scores
or below what is found already, and compares the members of opened groups
exactly.

Candidates are dealt out in blocks by a hash of their keys, so neither a large
label nor copies of one vector fill a task; anchors visit every block in slices.
"""

from __future__ import annotations

from heapq import heappop, heappush
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rowgate.llm.storage import checkpointed

POSITIVES, NEGATIVES = 5, 10
#: A negative's score in percent of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Candidates and anchors of a task, about.
BLOCK, SLICE = 16_384, 5_000
#: Trees of a block; labels share them by hash.
TREES = 16
#: Members from which on a group gets a node of its own, how radii shrink by level, and centres tried at a time.
LEAST_MEMBERS, SHRINK, AT_ONCE = 64, 0.7, 64
#: Room for rounding in angles and bounds.
ROUNDING = 1e-6


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of numbers of one length as rows."""
    column = column.combine_chunks()
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


class CoverTree:
    """Nodes over candidates: a centre, the angle that covers all members, nodes below, and members of no such node."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.norm = np.sqrt(squares.max())
        raised = np.hstack([vectors, np.sqrt(squares.max() - squares)[:, None]])
        self.points = raised / (self.norm or 1.0)
        self.centres: list[int] = []
        self.radii: list[float] = []
        self.below: list[list[int]] = []
        self.rest: list[np.ndarray] = []
        self._add(np.arange(len(ids)), np.pi)
        del self.points

    def _add(self, members: np.ndarray, radius: float) -> int:
        node, centre = len(self.centres), members[0]
        farthest = np.arccos(np.clip(self.points[members] @ self.points[centre], -1, 1)).max()
        self.centres.append(centre)
        self.radii.append(farthest + ROUNDING)
        self.below.append([])
        self.rest.append(members)
        if len(members) < 2 * LEAST_MEMBERS or farthest < ROUNDING:
            return node
        radius, rest = SHRINK * min(radius, farthest), []
        while len(members):
            near = self.points[members[:AT_ONCE]] @ self.points[members].T >= np.cos(radius)
            free = np.ones(len(members), dtype=bool)
            for at, covered in enumerate(near):
                if free[at]:
                    covered[at] = True
                    group = members[covered & free]
                    free &= ~covered
                    if len(group) < LEAST_MEMBERS:
                        rest.append(group)
                    else:
                        self.below[node].append(self._add(group, radius))
            members = members[free]
        self.rest[node] = np.concatenate(rest) if rest else members
        return node

    def bounds(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the highest score that members of each node can have with ``anchor``."""
        longest = np.linalg.norm(anchor) * self.norm
        angle = np.arccos(np.clip(self.vectors[self.centres] @ anchor / (longest or 1.0), -1, 1))
        radii, room = np.array(self.radii), longest * ROUNDING
        return longest * np.cos(np.minimum(angle + radii, np.pi)) - room, longest * np.cos(np.maximum(angle - radii, 0)) + room


class Search:
    """The best rows of several score windows for one anchor; equal scores go by id."""

    def __init__(self, anchor: np.ndarray, least: np.ndarray, most: np.ndarray, count: int) -> None:
        self.anchor, self.most, self.count = anchor, most, count
        self.least = least.copy()  # rises to the last kept score once a window is full
        self.scores = [np.zeros(0)] * len(most)
        self.ids = [np.zeros(0, np.int64)] * len(most)

    def compare(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = vectors @ self.anchor
        for window, (least, most) in enumerate(zip(self.least, self.most)):
            fits = (scores >= least) & (scores <= most)
            if fits.any():
                kept, names = np.append(self.scores[window], scores[fits]), np.append(self.ids[window], ids[fits])
                order = np.lexsort((names, -kept))[: self.count]
                self.scores[window], self.ids[window] = kept[order], names[order]
                if len(order) == self.count:
                    self.least[window] = kept[order[-1]]

    def descend(self, trees: list[CoverTree], wanted) -> None:
        """Search ``trees`` for rows that ``wanted(ids, labels)`` picks."""
        bounds = [tree.bounds(self.anchor) for tree in trees]
        agenda = []
        reach = lambda tree, node: heappush(agenda, (-bounds[tree][1][node], tree, node))
        for tree in range(len(trees)):
            reach(tree, 0)
        while agenda and -agenda[0][0] >= self.least.min():
            high, at, node = heappop(agenda)
            if not ((-high >= self.least) & (bounds[at][0][node] <= self.most)).any():
                continue
            tree = trees[at]
            for below in tree.below[node]:
                reach(at, below)
            rest = tree.rest[node]
            rest = rest[wanted(tree.ids[rest], tree.labels[rest])]
            if len(rest):
                self.compare(tree.ids[rest], tree.vectors[rest])


FOUND = "anchor long, window int, id long, score long"


def _searched(same: bool, count: int):
    """A function over a block of candidates and a slice of anchors: the best ``count`` rows per anchor and window.

    It looks among the rows of the anchor's label, or among all others.
    """

    def search(candidates: pa.Table, anchors: pa.Table) -> Iterator[tuple]:
        ids, labels, trees = (np.asarray(candidates.column(c)) for c in ("id", "label", "tree"))
        vectors = _matrix(candidates.column("vector")) if len(ids) else None
        forest = {t: CoverTree(*(values[trees == t] for values in (ids, labels, vectors))) for t in np.unique(trees)}
        names = zip(*(anchors.column(c).to_pylist() for c in ("id", "label", "tree", "least", "most")))
        for (anchor, label, tree, least, most), vector in zip(names, _matrix(anchors.column("vector")) if forest and len(anchors) else []):
            found = Search(vector, np.array(least, np.float64), np.array(most, np.float64), count)
            if same:
                wanted = lambda ids, labels: (labels == label) & (ids != anchor)
                found.descend([forest[tree]] if tree in forest else [], wanted)
            else:
                found.descend(list(forest.values()), lambda ids, labels: labels != label)
            for window, (keys, scores) in enumerate(zip(found.ids, found.scores)):
                yield np.full(len(keys), anchor), np.full(len(keys), window), keys, scores

    def table(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        columns = list(zip(*search(candidates, anchors))) or [[np.zeros(0)]] * 4
        types = {"anchor": pa.int64(), "window": pa.int32(), "id": pa.int64(), "score": pa.int64()}
        return pa.table({name: pa.array(np.concatenate(c).astype(t.to_pandas_dtype()), t) for (name, t), c in zip(types.items(), columns)})

    return table


def _best(candidates: DataFrame, anchors: DataFrame, blocks: int, slices: int, same: bool, count: int) -> DataFrame:
    """The best ``count`` candidates per anchor and window over all blocks, with their ``rank`` from 1."""
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    one = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    task = ["width", "block", "slice"]
    dealt = candidates.withColumn("block", one(blocks)).withColumn("slice", every(slices))
    visits = anchors.withColumn("slice", one(slices)).withColumn("block", every(blocks))
    found = dealt.groupBy(*task).cogroup(visits.groupBy(*task)).applyInArrow(_searched(same, count), FOUND)
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``is_anchor``.

    An anchor's positives are the POSITIVES other rows of its label with the
    highest scores.  For each, the NEGATIVES best rows of other labels follow
    whose scores are LEAST_PERCENT to MOST_PERCENT of the positive's; of equal
    scores the smaller key goes first.  Pairs without such rows are left out.

    Components are whole numbers; scores are exact while sums stay below 2^53.
    Rows with a null key or label, or a null vector or one with null or
    non-finite components, take no part.  Of rows that repeat a key, the least
    by label and vector counts.  Vectors are compared with those of their own
    length.  An empty table gives no rows.
    """
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.select(F.col(key).alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    usable = usable.where(F.col("id").isNotNull() & F.col("label").isNotNull() & ~odd)
    usable = usable.groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*")
    tree = F.pmod(F.xxhash64("label"), F.lit(TREES)).cast("int")
    usable = checkpointed(usable.select("*", F.size("vector").alias("width"), tree.alias("tree")))
    counts = usable.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("anchors")).first()
    parts = max(1, -(-counts["rows"] // BLOCK)), max(1, -(-counts["anchors"] // SLICE))

    candidates = usable.drop("asks")
    # Columns of their own, so that both sides of a block can be told apart.
    anchors = usable.where("asks").select([F.col(c).alias(c) for c in candidates.columns])
    anywhere = anchors.withColumns({"least": F.array(F.lit(float("-inf"))), "most": F.array(F.lit(float("inf")))})
    positives = checkpointed(_best(candidates, anywhere, *parts, same=True, count=POSITIVES))

    # One window of scores per positive, in the order of their ranks.
    ranked = positives.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("found"))
    share = lambda percent: F.transform("found.score", lambda score: score * percent / 100.0)
    windows = ranked.select(F.col("anchor").alias("id"), share(LEAST_PERCENT).alias("least"), share(MOST_PERCENT).alias("most"))
    negatives = _best(candidates, anchors.join(windows, "id"), *parts, same=False, count=NEGATIVES)
    positives = positives.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(positives, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
