"""Cutting lineage in storage that every executor reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.sources.tables import shared_root


def checkpointed(rows: DataFrame) -> DataFrame:
    """``rows``, computed once and kept in the session's shared checkpoint folder.

    Later reads neither repeat the work nor depend on the executors that did
    it.  A session without a checkpoint folder gets one beside its warehouse.
    """
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{shared_root(rows.sparkSession)}/checkpoints")
    return rows.checkpoint()


#: Narrow rows that are sent to every executor at most.
BROADCAST_ROWS = 300_000


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """``rows``, stored and marked for broadcast if there are few; else left for Spark to shuffle.  Narrow rows only."""
    rows = checkpointed(rows)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
