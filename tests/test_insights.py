"""Clusters, sketches and samples against brute-force answers on made-up rows and on the tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from rowgate.jobs import gold, insights
from rowgate.operators.clusters import linked_runs, near_duplicate_clusters
from rowgate.operators.sampling import sample_per_group
from rowgate.sources.tables import Warehouse

T0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def brute_force_clusters(rows, gap_seconds):
    ids = sorted({r[0] for r in rows})
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in rows:
        for b in rows:
            if a[0] != b[0] and a[1:3] == b[1:3] and abs((a[3] - b[3]).total_seconds()) <= gap_seconds:
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for i in ids:
        groups[find(i)].append(i)
    return {i: (min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}


def test_clusters_match_brute_force(spark, scratch_dir):
    rnd = random.Random(5)
    rows = []
    for n in range(300):
        rows.append((
            f"O{rnd.randint(0, 120):04d}",
            f"C{rnd.randint(0, 3)}",
            f"P{rnd.randint(0, 2)}",
            T0 + dt.timedelta(seconds=rnd.randint(0, 6 * 3600)),
        ))
    # Exactly ten minutes apart links; a hair more does not.
    rows += [("X1", "C9", "P9", T0), ("X2", "C9", "P9", T0 + dt.timedelta(minutes=10)),
             ("Y1", "C8", "P8", T0), ("Y2", "C8", "P8", T0 + dt.timedelta(minutes=10, microseconds=1))]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, product_id string, ts timestamp")
    got = {r["order_id"]: (r["cluster_id"], r["cluster_size"]) for r in near_duplicate_clusters(
        df, "order_id", ["customer_id", "product_id"], "ts", 600, Warehouse(spark, scratch_dir)
    ).collect()}
    assert got == brute_force_clusters(rows, 600)
    assert got["X2"] == ("X1", 2) and "Y1" not in got


def test_clusters_broadcast_nothing(spark, scratch_dir, capsys):
    rows = [("A", "C", "P", T0), ("B", "C", "P", T0), ("D", "C", "Q", T0)]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, product_id string, ts timestamp")
    wh = Warehouse(spark, scratch_dir)
    match = ["customer_id", "product_id"]
    near_duplicate_clusters(df, "order_id", match, "ts", 600, wh).explain()
    linked_runs(df, "order_id", match, "ts", 600).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 2 and "Broadcast" not in plans


def test_sample_per_group_is_bounded_repeatable_and_covers_small_groups(spark):
    rows = [("hot", i) for i in range(500)] + [("rare", i) for i in range(3)] + [("rare", 1)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    a = sorted(tuple(r) for r in sample_per_group(df, "g", 20, seed=11).collect())
    b = sorted(tuple(r) for r in sample_per_group(df.repartition(7), "g", 20, seed=11).collect())
    counts = Counter(g for g, _ in a)
    assert counts == {"hot": 20, "rare": 4}
    assert a == b
    assert len(set(a)) == 20 + 3


def test_sample_quarantine_for_review(spark, small_tables):
    sample = insights.sample_quarantine_for_review(spark, small_tables, n=5).collect()
    per_code = Counter(r["check_type"] for r in sample)
    assert per_code and max(per_code.values()) <= 5
    assert all(r["check_type"] in r["reason_codes"] for r in sample)


def test_sketch_error_bounds(spark, small_tables):
    passed = gold.passed_from_feed(spark, small_tables)
    exact = {r[0]: (r[1], r[2]) for r in passed.groupBy(F.to_date("order_ts")).agg(F.count("*"), F.count_distinct("customer_id")).collect()}
    for r in insights.approx_daily_active_customers(spark, small_tables).collect():
        rows, distinct = exact[r["order_date"]]
        assert r["rows"] == rows
        assert abs(r["approx_customers"] - distinct) <= (1 if distinct < 20 else 0.05 * distinct)

    amounts = defaultdict(list)
    for r in passed.select("region", "order_amount").collect():
        if not math.isnan(r[1]):
            amounts[r[0]].append(r[1])
    for r in insights.approx_amount_quantiles_by_region(spark, small_tables).collect():
        values = sorted(amounts[r["region"]])
        n = len(values)
        assert r["rows"] == n
        for q, v in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
        assert r["p50"] <= r["p90"] <= r["p99"]


def test_heavy_customers(spark, small_tables):
    passed = gold.passed_from_feed(spark, small_tables)
    n = passed.count()
    exact = {r[0]: r[1] for r in passed.groupBy("customer_id").count().collect()}
    got = {r[0]: r[1] for r in insights.approx_heavy_customers(spark, small_tables).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    assert all(exact[c] >= 0.009 * n and abs(est - exact[c]) <= 0.001 * n for c, est in got.items())
    assert "CU-00077777" in got


def test_order_clusters_match_brute_force_on_the_tables(spark, small_tables, odd_tables):
    from comparison import duckdb_views
    from rowgate.jobs.oracles import shared_sql

    pairs_sql = shared_sql("gated_orders") + """
    , r AS (SELECT order_id, customer_id, product_id, order_ts FROM silver
            WHERE order_id IS NOT NULL AND trim(order_id) <> '' AND customer_id IS NOT NULL
              AND product_id IS NOT NULL AND order_ts IS NOT NULL)
    SELECT DISTINCT a.order_id, b.order_id FROM r a JOIN r b
      ON a.customer_id = b.customer_id AND a.product_id = b.product_id AND a.order_id < b.order_id
     AND abs(epoch_us(a.order_ts) - epoch_us(b.order_ts)) <= 600000000
    """
    for tables in (small_tables, odd_tables):
        parent: dict[str, str] = {}

        def find(x):
            parent.setdefault(x, x)
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for a, b in duckdb_views(tables).execute(pairs_sql).fetchall():
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        groups = defaultdict(list)
        for x in list(parent):
            groups[find(x)].append(x)
        expected = {i: (min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}
        got = {r[0]: (r[1], r[2]) for r in insights.near_duplicate_order_clusters(spark, tables).collect()}
        assert got == expected


def test_copies_of_a_row_are_drawn_independently(spark):
    from rowgate.operators.sampling import sample_per_group

    pairs = spark.range(400).selectExpr("id div 2 AS pair", "'g' AS grp")
    drawn = [r["pair"] for r in sample_per_group(pairs, "grp", 20, seed=3).collect()]
    assert len(drawn) == 20 and len(set(drawn)) > 12
    assert sample_per_group(pairs, "grp", 1000, seed=3).count() == 400
