"""Micro-batches of JSON lines: parsed rows and dead letters."""

from __future__ import annotations

from pyspark.sql import functions as F

from rowgate.streaming.orders import json_micro_batch


def test_a_line_is_parsed_once_for_both_outputs(spark, scratch_dir):
    # Made-up lines: a good one, a quoted quantity and a broken one.
    bodies = ['{"order_id":"O1","quantity":2}', '{"order_id":"O2","quantity":"2"}', '{"order_id":']
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(body):
        read.add(1)
        return body

    lines = spark.createDataFrame([("f", i, body) for i, body in enumerate(bodies)], "source_file string, line_no long, body string")
    json_micro_batch(lines.withColumn("body", counted.asNondeterministic()("body")), 0, scratch_dir)
    rows = spark.read.parquet(f"{scratch_dir}/rows").orderBy("line_no").collect()
    letters = spark.read.parquet(f"{scratch_dir}/dead_letters").orderBy("line_no").collect()
    assert [(r.order_id, r.quantity, r.dead_letter) for r in rows] == [("O1", 2, False), ("O2", None, True), (None, None, True)]
    assert [(r.line_no, r._corrupt_record) for r in letters] == [(1, bodies[1]), (2, bodies[2])]
    assert read.value == len(bodies)
