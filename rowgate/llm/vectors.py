"""Near-duplicate vectors: an exact metric range join over pivot cells.

Two unit vectors with cosine c lie sqrt(2 - 2c) apart.  In each label some
vectors serve as pivots, and every vector lives in the cell of its nearest one.
By the triangle inequality a partner within distance r can only live in a cell
whose pivot is at most 2r farther from the vector than its nearest pivot; the
vector visits those cells.  So each cell joins its residents with its visitors
on its own and no link is lost.  Large cells are cut into a grid of tasks, so
many residents by so many visitors.

A task reports numbers of links, and for every vector one link to the least
that it is joined to, never all pairs: its output grows with its vectors.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowgate.llm.components import components
from rowgate.llm.storage import checkpointed

LEAST_COSINE = 0.93
#: Pivots per label.
PIVOTS = 8
#: Residents that a task holds in memory, visitors that pass by them, and how many of these at once.
RESIDENTS, VISITORS, AT_ONCE = 2000, 50_000, 1000
#: Room for rounding in distances; cosines are compared exactly as computed.
ROUNDING = 1e-6


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of numbers of one length as rows."""
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def unit_vectors(rows: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """(id, label, width, unit) of the vectors that can have links: with a label, finite and not zero."""
    odd = F.exists("values", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    found = rows.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("values"))
    found = found.where(F.col("id").isNotNull() & F.col("label").isNotNull() & ~odd)
    # Scaled first, so that squares neither overflow nor vanish.
    found = found.withColumn("largest", F.array_max(F.transform("values", lambda x: F.abs(x)))).where("largest > 0")
    found = found.withColumn("scaled", F.transform("values", lambda x: x / F.col("largest")))
    found = found.withColumn("length", F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x)))
    return found.select("id", "label", F.size("values").alias("width"), F.transform("scaled", lambda x: x / F.col("length")).alias("unit"))


def _into_cells(pivots: dict[tuple, np.ndarray], reach: float):
    """A function that sends every vector to its own cell as a resident, and to all in reach as a visitor."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = list(zip(batch.column("label").to_pylist(), batch.column("width").to_pylist()))
            for kind in set(kinds):
                some = batch.filter(pa.array([k == kind for k in kinds]))
                apart = np.sqrt(np.maximum(0, 2 - 2 * _matrix(some.column("unit")) @ pivots[kind].T))
                row, cell = np.nonzero(apart <= apart.min(axis=1)[:, None] + 2 * reach + ROUNDING)
                row = np.concatenate([row, np.arange(len(apart))])
                cell = np.concatenate([cell, apart.argmin(axis=1)]).astype(np.int32)
                sent = some.take(pa.array(row)).append_column("cell", pa.array(cell))
                yield sent.append_column("resident", pa.array(np.arange(len(row)) >= len(row) - len(apart)))

    return send


class _Task:
    """The residents of one task, with their links so far and the least id that each is known to be joined to."""

    def __init__(self, least: float) -> None:
        self.least, self.parts = least, []
        self.ids = None

    def settle(self) -> None:
        if self.ids is None:
            self.ids = np.concatenate([ids for ids, _ in self.parts]) if self.parts else np.zeros(0, np.int64)
            self.units = np.concatenate([units for _, units in self.parts]) if self.parts else None
            self.low, self.links = self.ids.copy(), np.zeros(len(self.ids), np.int64)

    def pass_by(self, ids: np.ndarray, units: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Links (id, low) that join these visitors and the residents near them."""
        self.settle()
        if not len(self.ids):
            return ids[:0], ids[:0]
        near = (self.units @ units.T >= self.least) & (self.ids[:, None] != ids[None, :])
        self.links += near @ copies
        mine, theirs = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        near = near[np.ix_(mine, theirs)]
        before, low, visitors = self.low[mine], self.low[mine], ids[theirs]
        none = np.iinfo(np.int64).max
        while near.size:  # the least id spreads along the links
            visitors = np.minimum(visitors, np.where(near, low[:, None], none).min(axis=0))
            spread = np.minimum(low, np.where(near, visitors[None, :], none).min(axis=1))
            if (spread == low).all():
                break
            low = spread
        self.low[mine] = low
        moved = low != before
        return np.concatenate([ids[theirs], self.ids[mine][moved]]), np.concatenate([visitors, low[moved]])


FOUND = "id long, low long, links long"


def _join(least: float):
    """A function over rows sorted by task, residents first: links (id, low), and the number of links per resident."""

    def found(ids: np.ndarray, low: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"id": ids, "low": low, "links": links})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, task = None, _Task(least)
        for batch in batches:
            names = list(zip(*(batch.column(c).to_pylist() for c in ("label", "width", "cell", "block", "slice", "resident"))))
            cuts = [i for i in range(len(names)) if i == 0 or names[i] != names[i - 1]] + [len(names)]
            for start, end in zip(cuts, cuts[1:]):
                if names[start][:-1] != name:
                    task.settle()
                    yield found(task.ids, task.ids, task.links)
                    name, task = names[start][:-1], _Task(least)
                for at in range(start, end, AT_ONCE):
                    some = batch.slice(at, min(AT_ONCE, end - at))
                    ids, units = np.asarray(some.column("id")), _matrix(some.column("unit"))
                    if names[start][-1]:
                        task.parts.append((ids, units))
                    else:
                        linked, low = task.pass_by(ids, units, np.asarray(some.column("copies")))
                        yield found(linked, low, np.zeros(len(linked), np.int64))
        task.settle()
        yield found(task.ids, task.ids, task.links)

    return join


def near_duplicate_vectors(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = LEAST_COSINE
) -> DataFrame:
    """Per row: ``key``, n_links, component_id and kept.

    Vectors of one label are linked when their cosine is ``least`` or more.
    n_links counts other vectors linked directly, component_id is the smallest
    key reachable by links.  Null labels, and vectors that are null, empty,
    zero or hold null or non-finite components, are linked with nothing, nor
    are vectors of different lengths.  Keys are unique integers.  The driver
    holds PIVOTS vectors per label; labels are expected to be a short list.
    """
    usable = checkpointed(unit_vectors(rows, key, vector, label))
    # Equal vectors are compared as one that counts for all.
    of = ["label", "width", "unit"]
    classes = checkpointed(usable.groupBy(*of).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    drawn = classes.groupBy("label", "width", F.pmod(F.xxhash64("id"), F.lit(PIVOTS))).agg(F.min_by("unit", "id").alias("unit"))
    pivots: dict[tuple, list] = {}
    for row in drawn.collect():
        pivots.setdefault((row.label, row.width), []).append(row.unit)
    send = _into_cells({kind: np.array(units) for kind, units in pivots.items()}, float(np.sqrt(2 - 2 * least)))
    schema = T.StructType([*classes.schema, T.StructField("cell", T.IntegerType()), T.StructField("resident", T.BooleanType())])
    sent = classes.mapInArrow(send, schema)

    # The grid of each cell: blocks of residents by slices of visitors.
    cell = ["label", "width", "cell"]
    some = lambda resident, size: F.ceil(F.greatest(F.count(F.when(F.col("resident") == resident, 1)), F.lit(1)) / size).cast("int")
    grid = sent.groupBy(*cell).agg(some(True, RESIDENTS).alias("blocks"), some(False, VISITORS).alias("slices"))
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    one = lambda count: F.array(F.pmod(F.xxhash64("id"), F.col(count)).cast("int"))
    tasks = (
        sent.join(grid, cell)
        .withColumn("block", F.explode(F.when(F.col("resident"), one("blocks")).otherwise(every("blocks"))))
        .withColumn("slice", F.explode(F.when(F.col("resident"), every("slices")).otherwise(one("slices"))))
    )
    task = [*cell, "block", "slice"]
    dealt = tasks.repartition(*task).sortWithinPartitions(*task, F.desc("resident"))
    found = checkpointed(dealt.select(*task, "resident", "id", "unit", "copies").mapInArrow(_join(least), FOUND))

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.where("id <> low"), "id", "low")
    known = (
        classes.join(links, "id", "left")
        .join(groups, "id", "left")
        .select(*of, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    by_id = usable.join(known, of).select("id", "n_links", "component")
    component = F.coalesce("component", "id")
    return (
        rows.select(F.col(key).alias("id"))
        .join(by_id, "id", "left")
        .select(
            F.col("id").alias(key),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("id")).alias("kept"),
        )
    )
