"""Properties of the gate on generated rows, and of its plans.

Rows are generated by hypothesis from small made-up value pools, with NULLs,
blanks, repeats and dirty text mixed in.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rowgate.operators.aggregates import daily_volume, revenue_by_dimension
from rowgate.operators.gate import passed_rows, quarantine_rows
from rowgate.presets import orders as P

RUN_TS = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
RAW = (
    "order_id string, customer_id string, order_ts string, region string, product_id string, "
    "quantity bigint, unit_price double, discount_amount double, status string, source_file string"
)

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["O1", "O2", "O3", "O4", "O5", " ", "", None]),
        st.sampled_from(["C1", "C2", "", None]),
        st.sampled_from(["2026-05-01T10:00:00Z", "2026-05-02 11:30", "2026-05-01T23:15:00-05:00", "junk", None]),
        st.sampled_from(["West", " west", "EAST", None]),
        st.sampled_from(["P1", "P2", None]),
        st.sampled_from([1, 2, 0, -1, 3_000_000_000, None]),
        st.sampled_from([1.5, 0.0, -2.0, 19.99, None]),
        st.sampled_from([0.0, 1.0, -1.0, None]),
        st.sampled_from(["PAID", "paid", " paid", "lost", None]),
        st.sampled_from(["f1", "f2"]),
    ),
    min_size=0,
    max_size=30,
)


def _tagged(spark, rows, partitions=1):
    df = spark.createDataFrame(rows, RAW).repartition(partitions)
    return P.tag(P.standardize(P.add_lineage(df, RUN_TS)))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_passed_and_quarantined_partition_the_input(spark, rows):
    tagged = _tagged(spark, rows)
    passed = passed_rows(tagged).count()
    quarantined = quarantine_rows(tagged, "r", RUN_TS).count()
    assert passed + quarantined == len(rows)
    ids = [r[0] for r in passed_rows(tagged).select("order_id").collect()]
    assert len(ids) == len(set(ids)) and all(i is not None and i.strip(" ") for i in ids)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_results_do_not_depend_on_partitioning(spark, rows):
    def gold(partitions):
        t = _tagged(spark, rows, partitions)
        return (
            sorted(tuple(r) for r in daily_volume(passed_rows(t)).collect()),
            sorted(tuple(r) for r in revenue_by_dimension(passed_rows(t)).collect()),
            sorted((r["order_id"] or "", tuple(r["reason_codes"])) for r in t.collect()),
        )

    assert gold(1) == gold(5)


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_gate_plan_has_no_python(spark, small_tables):
    from rowgate.jobs.order_gate import tagged_from_feed

    plan = physical_plan(tagged_from_feed(spark, small_tables))
    assert "Python" not in plan
    assert "ArrowEval" not in plan and "BatchEval" not in plan


def test_scans_prune_columns_and_push_filters(spark, small_tables):
    from rowgate.jobs.audits import unparsable_timestamps
    from rowgate.plans.incremental import batch_filter

    plan = physical_plan(unparsable_timestamps(spark, small_tables))
    assert "ReadSchema: struct<order_ts:string,source_file:string>" in plan
    feed = spark.read.parquet(f"{small_tables}/order_feed.parquet")
    pushed = physical_plan(feed.filter(batch_filter(dt.date(2026, 1, 14))).select("order_id"))
    assert "PushedFilters: [IsNotNull(landed_at), GreaterThanOrEqual(landed_at" in pushed


def test_building_a_plan_runs_no_job(spark, small_tables):
    from rowgate.operators import gate, metrics
    from rowgate.operators.aggregates import revenue_share

    feed = spark.read.parquet(f"{small_tables}/order_feed.parquet")
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    tagged = P.tag(P.standardize(P.add_lineage(feed, RUN_TS)))
    revenue_share(passed_rows(tagged), "status")
    metrics.reason_metrics(gate.failure_counts(tagged, P.ORDER_CODES), P.ORDER_CODES, "r", RUN_TS)
    daily_volume(passed_rows(tagged))
    assert len(tracker.getJobIdsForGroup(None)) == before


def test_metrics_come_from_one_aggregate(spark, small_tables):
    from rowgate.jobs.order_gate import metrics_by_reason

    tree = physical_plan(metrics_by_reason(spark, small_tables)).split("\n\n")[0]
    # Two for the duplicate-key count, two for the one-row failure counts.
    assert tree.count("HashAggregate") == 4
    plan = tree
    assert "Generate" in plan

