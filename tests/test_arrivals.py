"""First arrivals on a stream: known across micro-batches and restarts, with values unchanged."""

from __future__ import annotations

import os

import pytest

from comparison import normalize
from rowgate.streaming.batches import run_available
from rowgate.streaming.orders import first_arrivals

SCHEMA = "id string, file string, line long, at timestamp, price double, text string"


@pytest.fixture(autouse=True)
def library_on_workers(spark):
    spark.sparkContext.environment["PYTHONPATH"] = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_only_the_first_row_of_an_id_is_none_of_the_repeats(spark, scratch_dir):
    # Made-up rows: NULL, NaN and line breaks, identical rows, and an id that comes again after a restart.
    def row(id, line, at="2026-01-01 00:00:00.123456", price=0.1, text=None):
        return id, "f", line, at, price, text

    landings = [
        [row("a", 10), row("a", 9, price=float("nan")), row("b", 1, price=None), row("b", 1, price=None), row(None, 3), row(None, 2**60, text='x"\n\\ü')],
        [row("a", 1, "2025-01-01 00:00:00"), row("c", 2, "2026-02-02 00:00:00"), row("c", 1, "2026-02-03 00:00:00")],
    ]
    first = [["a 9", "b 1", "None 3"], ["c 2"]]
    every = None
    for landing, expected in zip(landings, first):
        rows = spark.createDataFrame(landing, SCHEMA.replace("timestamp", "string"))
        rows = rows.withColumn("at", rows["at"].cast("timestamp"))
        rows.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        every = rows if every is None else every.unionByName(rows)
        flagged = first_arrivals(spark.readStream.schema(rows.schema).parquet(f"{scratch_dir}/in"), "id", ["at", "file", "line"], "repeated")
        run_available(
            flagged.writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/state").trigger(availableNow=True).start(f"{scratch_dir}/out")
        )
        stored = spark.read.parquet(f"{scratch_dir}/out")
        assert normalize(stored.drop("repeated").collect()) == normalize(every.collect())
        found = {f"{r.id} {r.line}" for r in stored.filter("not repeated").collect()}
        assert set(expected) <= found
        assert stored.filter("not repeated").count() == len(found)
    assert found == {name for names in first for name in names}
