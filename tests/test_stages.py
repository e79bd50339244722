"""The staged flow: stage names, stored tables, agreement with the direct jobs and resuming."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowgate.jobs import gold, order_gate, staged
from rowgate.jobs.order_gate import bronze_from_feed
from rowgate.plans import stages as S
from rowgate.presets import orders as P
from rowgate.sources.tables import Warehouse


def test_unknown_stage_is_rejected_before_any_write(spark, small_tables, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    with pytest.raises(ValueError):
        S.run_staged(wh, "silverr", lambda: bronze_from_feed(spark, small_tables), "r", P.DEFAULT_RUN_TS)
    assert not any(wh.exists(t) for t in P.STAGE_TABLES)


def test_staged_run_counts_match_direct_jobs(spark, small_tables):
    counts = {r["table_name"]: r["row_count"] for r in staged.staged_run_all(spark, small_tables).collect()}
    tagged = order_gate.reason_codes(spark, small_tables)
    assert counts[P.BRONZE] == spark.read.parquet(f"{small_tables}/order_feed.parquet").count()
    assert counts[P.SILVER] == counts[P.BRONZE]
    assert counts[P.PASSED] == tagged.filter(F.col("quality_status") == "PASS").count()
    assert counts[P.PASSED] + counts[P.QUARANTINE] == counts[P.SILVER]
    assert counts[P.SCHEMA_CHECKS] == order_gate.schema_drift_report(spark, small_tables).count()
    assert counts[P.METRICS] == order_gate.quality_metrics_summary(spark, small_tables).count()
    assert counts[P.GOLD_DAILY] == gold.daily_order_volume(spark, small_tables).count()
    assert counts[P.GOLD_REGION] == gold.revenue_by_region(spark, small_tables).count()


def test_reports_are_sorted(spark, small_tables):
    regions = [r["gross_revenue"] for r in staged.report_regions(spark, small_tables).collect()]
    finite = [x for x in regions if x == x]
    assert finite == sorted(finite, reverse=True)
    days = [r["order_date"] for r in staged.report_daily(spark, small_tables).collect()]
    assert days == sorted(days)
    trend = [(r["metric_date"], r["check_type"]) for r in staged.report_quality_trend(spark, small_tables).collect()]
    assert trend == sorted(trend, key=lambda t: (-t[0].toordinal(), t[1]))


class Stop(Exception):
    pass


class StopAfter(Warehouse):
    def __init__(self, spark, root, limit):
        super().__init__(spark, root)
        self.limit, self.done = limit, 0

    def write(self, df, name, partition_by=None, mode="overwrite", dynamic=False):
        if self.done >= self.limit:
            raise Stop(name)
        super().write(df, name, partition_by=partition_by, mode=mode, dynamic=dynamic)
        self.done += 1


@pytest.mark.parametrize("limit", [3, 5, 9, 13])
def test_resume_after_a_stop_matches_an_uninterrupted_run(spark, small_tables, scratch_dir, limit):
    def source():
        return bronze_from_feed(spark, small_tables)

    full = Warehouse(spark, f"{scratch_dir}/full")
    S.run_staged(full, "all", source, "r1", P.DEFAULT_RUN_TS)
    expected = {r["table_name"]: r["row_count"] for r in S.table_counts(full).collect()}

    with pytest.raises(Stop):
        S.run_staged(StopAfter(spark, f"{scratch_dir}/cut", limit), "all", source, "r1", P.DEFAULT_RUN_TS)
    wh = Warehouse(spark, f"{scratch_dir}/cut")
    ran = S.resume_staged(wh, source, "r1", P.DEFAULT_RUN_TS)
    assert ran
    assert {r["table_name"]: r["row_count"] for r in S.table_counts(wh).collect()} == expected
    assert S.resume_staged(wh, source, "r1", P.DEFAULT_RUN_TS) == []
    assert {r[0] for r in wh.read(P.QUARANTINE).select("pipeline_run_id").distinct().collect()} == {"r1"}


def test_stage_alone_outdates_later_stages(spark, scratch_dir, small_tables):
    wh = Warehouse(spark, scratch_dir)
    source = lambda: bronze_from_feed(spark, small_tables, P.DEFAULT_RUN_TS)
    S.run_staged(wh, "all", source, "r", P.DEFAULT_RUN_TS)
    S.run_stage(wh, "silver", source, "r", P.DEFAULT_RUN_TS)
    assert [S.stage_done(wh, name, "r") for name in S.STAGES] == [True, True, False, False]
