"""Ranks of large groups, and the market reports where reference SQL can't say all."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodgeflow import jobs
from lodgeflow.operators.ranks import group_medians, values_at_ranks
from lodgeflow.plans import market as mk
from lodgeflow.plans.reference_sql import HOSTS_OVER_MONTH_SPANS_SQL
from tests.compare import duck


def test_medians_of_a_large_group_equal_the_built_in_ones(spark):
    # Two thirds of the rows stand in one group, nearly all with a value of their own.
    group = F.when(F.col("id") % 3 < 2, "hot").when(F.col("id") % 7 == 0, None).otherwise(F.concat(F.lit("g"), F.col("id") % 50))
    value = F.when(F.col("id") % 11 > 0, F.exp((F.xxhash64("id") % 1_000_003) / 50_000))
    rows = spark.range(300_000).select(group.alias("k"), value.alias("v"))
    want = {r.k: r.m for r in rows.groupBy("k").agg(F.median("v").alias("m")).collect()}
    got = {r.k: r.m for r in group_medians(rows, ["k"], "v", "m").collect()}
    assert got == want and None in got and len(got) > 10


def test_ranks_count_repeats_and_skip_nulls(spark):
    rows = spark.createDataFrame(
        [("a", 2.0), ("a", 2.0), ("a", 1.0), ("a", None), ("b", None), (None, 5.0)], "k string, v double"
    )
    ranks = {"least": lambda n: F.lit(1), "second": lambda n: F.least(n, F.lit(2)), "largest": lambda n: n}
    got = {tuple(r) for r in values_at_ranks(rows, ["k"], "v", ranks).collect()}
    assert got == {("a", 1.0, 2.0, 2.0), (None, 5.0, 5.0, 5.0)}
    assert values_at_ranks(rows.limit(0), ["k"], "v", ranks).count() == 0


def test_concentration_with_ties_at_the_limit(spark):
    month = dt.date(2020, 5, 1)
    # 150 hosts: two are the top 1 %, the second of them tied with eleven others.
    revenue = [100.0] + [50.0] * 12 + [1.0] * 137
    rows = spark.createDataFrame(
        [("A", month, i, r) for i, r in enumerate(revenue)] + [(None, month, 1, 0.0)],
        "listing_neighbourhood string, month date, host_id long, revenue double",
    )
    got = {r.listing_neighbourhood: r for r in mk.host_revenue_concentration(rows).collect()}
    total = sum(revenue)
    assert (got["A"].hosts, got["A"].top_1pct_hosts) == (150, 2)
    assert got["A"].top_1pct_share == pytest.approx(100 * 150 / total)
    assert got["A"].top_10_share == pytest.approx(100 * 550 / total)
    assert got[None].top_10_share is None and got[None].hosts == 1


def test_price_index_passes_over_months_without_matches(spark):
    def day(month):
        return dt.date(2020, month, 1)

    changes = spark.createDataFrame(
        [(1, day(6), 20.0, day(5), 10.0), (1, day(8), 90.0, day(6), 20.0), (1, day(9), 45.0, day(8), 90.0), (2, day(9), 8.0, day(8), 1.0)],
        "listing_id long, month date, price double, previous_month date, previous_price double",
    )
    versions = spark.createDataFrame(
        [(i, day(m), "A") for i in (1, 2) for m in (5, 6, 8, 9)], "listing_id long, scraped_date date, listing_neighbourhood string"
    )
    got = [tuple(r)[1:] for r in mk.matched_listing_price_index(changes, versions).orderBy("month").collect()]
    assert [r[:2] for r in got] == [(day(6), 1), (day(9), 2)]
    assert [x for r in got for x in r[2:]] == pytest.approx([2.0, 200.0, 2.0, 400.0])


def test_span_counts_lie_near_the_exact_ones(spark, sf001):
    columns = "listing_neighbourhood, month, span_months, hosts, listings"
    exact = {r[:3]: r[3:] for r in duck(sf001).sql(f"SELECT {columns} FROM ({HOSTS_OVER_MONTH_SPANS_SQL})").fetchall()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.hosts_over_month_spans(spark, sf001).select(*columns.split(", ")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(g - e) <= max(1, 0.05 * e) for key in exact for g, e in zip(got[key], exact[key]))
