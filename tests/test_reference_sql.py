"""Every job that has reference SQL returns exactly what that SQL returns, on two input sets."""

from __future__ import annotations

import importlib

import pytest

from comparison import compare, duckdb_views
from rowgate.jobs.oracles import oracle_queries

JOB_MODULES = [
    "rowgate.jobs.order_gate",
    "rowgate.jobs.gold",
    "rowgate.jobs.audits",
    "rowgate.jobs.sources",
    "rowgate.jobs.corrections",
    "rowgate.jobs.json_channel",
    "rowgate.jobs.staged",
    "rowgate.jobs.incremental",
]


def job(name: str):
    for module in JOB_MODULES:
        fn = getattr(importlib.import_module(module), name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_job_matches_reference_sql(spark, request, name, which):
    tables = request.getfixturevalue(which)
    got = job(name)(spark, tables).collect()
    expected = duckdb_views(tables).execute(SQL[name]).fetchall()
    ok, message = compare(got, expected)
    assert ok, message
