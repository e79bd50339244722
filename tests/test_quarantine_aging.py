"""Waiting times of quarantined orders: what is moved for them, and their reason codes."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from rowgate.jobs import audits
from rowgate.jobs.order_gate import bronze_from_feed
from rowgate.presets import orders as P


def test_only_ids_codes_and_landing_times_are_shuffled(spark, small_tables, capsys):
    audits.quarantine_aging(spark, small_tables).explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled
    assert not [c for columns in shuffled for c in ("region", "unit_price", "quantity", "status") if c in columns]


def test_reason_codes_equal_those_of_the_gate(spark, odd_tables):
    bronze = bronze_from_feed(spark, odd_tables)
    columns = [P.KEY, "landed_at", "reason_codes"]
    expected = P.tag(P.standardize(bronze, keep=("landed_at",))).select(columns)
    found = P.reason_codes_with(bronze, ["landed_at"])
    assert found.filter(F.size("reason_codes") > 1).count() > 0
    assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0
