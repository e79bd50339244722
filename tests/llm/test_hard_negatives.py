"""Hard negatives against a comparison of all rows."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowgate.llm import hard_negatives, jobs

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, anchor string"


@pytest.fixture(scope="module", autouse=True)
def library_on_workers(spark):
    spark.sparkContext.environment["PYTHONPATH"] = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def expected(rows) -> set[tuple]:
    usable = {}
    for i, vector, label, *_ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = ((label + 1) % 10 if i % 7 == 0 else label, [math.floor(256 * float(np.float32(x))) for x in vector])
    found = set()
    for anchor in (i for i in usable if i % 100 == 0):
        label, vector = usable[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, (l, v) in usable.items() if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:10]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return found


def made(count: int, spread: float):
    """Vectors around a few centres, a third of them copies of one, and unusable ones."""
    draw = random.Random(count)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = []
    for i in range(count):
        vector = centres[0] if i % 3 == 0 else [x + draw.gauss(0, spread) for x in draw.choice(centres)]
        rows.append((i, vector, draw.randrange(4) if i % 5 else 9, 1, "x"))
    odd = [None, [0.0] * 6, [float("nan")] * 6, [None] * 6, [float("inf")] * 6]
    return rows + [(count + i, v, 1, 1, "x") for i, v in enumerate(odd)] + [(count + 50, centres[1], None, 1, "x")]


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equal_to_comparing_all(spark, scratch_dir, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK", 700)
    monkeypatch.setattr(hard_negatives, "SLICE", 9)
    rows = made(2000, spread)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = jobs.hard_negatives(spark, scratch_dir).collect()
    assert {tuple(r) for r in found} == expected(rows) and len(found) == len(expected(rows)) > 0


def test_trees_skip_groups(monkeypatch):
    rows = [r for r in made(3000, 0.05) if r[1] and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    vectors = np.floor(256 * np.array([r[1] for r in rows]))
    tree = hard_negatives.CoverTree(np.array([r[0] for r in rows]), np.array([r[2] for r in rows]), vectors)
    search = hard_negatives.Search(vectors[1], np.array([-np.inf]), np.array([np.inf]), 5)
    compared = []
    compare = search.compare
    search.compare = lambda ids, some: (compared.append(len(ids)), compare(ids, some))
    search.descend([tree], lambda ids, labels: ids >= 0)
    assert list(search.scores[0]) == sorted(vectors @ vectors[1], reverse=True)[:5]
    assert sum(compared) < len(rows) / 2


def test_empty_and_repeated_rows(spark):
    rows = spark.createDataFrame(made(300, 0.5), SCHEMA).withColumn("embedding", F.transform("embedding", lambda x: F.round(x * 100)))
    once = hard_negatives.hard_negatives(rows, F.col("vec_id") % 100 == 0)
    twice = hard_negatives.hard_negatives(rows.unionByName(rows), F.col("vec_id") % 100 == 0)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) != []
    assert hard_negatives.hard_negatives(rows.limit(0), F.lit(True)).count() == 0
