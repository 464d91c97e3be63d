"""Type-2 history: laws, merges, late rows and replays."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from lodgeflow import jobs
from lodgeflow.operators import history as scd
from lodgeflow.plans import history as hist
from lodgeflow.plans import listing as lst
from tests.compare import normalise

D = dt.date


def rows_of(df, cols):
    return normalise(df.select(*cols).collect())


@pytest.fixture(scope="module")
def typed_small(spark, sf0001):
    return lst.typed_listing(jobs.raw_listing(spark, sf0001), with_hashes=True).cache()


def test_laws_hold_on_the_tables(typed_small):
    for h, key in ((hist.host_snapshot(typed_small), hist.HOST_KEY),
                   (hist.property_snapshot(typed_small), hist.PROPERTY_KEY)):
        assert scd.check_history(h, key) == (0, 0)
        assert h.groupBy(*key, "valid_from").count().where("count > 1").count() == 0


def test_repeated_rows_change_nothing(typed_small):
    once = hist.host_snapshot(typed_small)
    twice = hist.host_snapshot(typed_small.unionByName(typed_small))
    assert rows_of(once, once.columns) == rows_of(twice, once.columns)


def test_conflicting_rows_keep_the_least(spark):
    rows = [(1, D(2020, 5, 1), "b", "x"), (1, D(2020, 5, 1), "a", None), (1, D(2020, 5, 1), "a", "y")]
    df = spark.createDataFrame(rows, "k int, d date, name string, place string")
    out = scd.build_history(df, ("k",), "d", ("name", "place")).collect()
    assert [(r.name, r.place) for r in out] == [("a", None)]


def test_versions_half_open(spark):
    rows = [(1, D(2020, 5, 1), "a"), (1, D(2020, 6, 1), "b"), (2, D(2020, 5, 1), "c")]
    df = spark.createDataFrame(rows, "k int, d date, v string")
    h = {(r.k, r.valid_from): r.valid_to for r in scd.build_history(df, ("k",), "d", ("v",)).collect()}
    assert h == {(1, D(2020, 5, 1)): D(2020, 6, 1), (1, D(2020, 6, 1)): None, (2, D(2020, 5, 1)): None}


def test_grace_month_clamps_to_month_end(spark):
    df = spark.createDataFrame([(1, D(2019, 12, 1)), (1, D(2020, 1, 31)), (1, D(2020, 3, 2))], "host_id int, valid_from date")
    out = {r.valid_from: r.valid_to for r in hist.validity_with_grace(df).collect()}
    assert out == {D(2019, 12, 1): D(2020, 2, 29), D(2020, 1, 31): D(2020, 4, 2), D(2020, 3, 2): None}


def test_timestamp_merge_ignores_older_rows(spark):
    base = spark.createDataFrame([(1, D(2020, 6, 1), "a"), (2, D(2020, 6, 1), "b")], "k int, d date, v string")
    history = scd.build_history(base, ("k",), "d", ("v",))
    batch = spark.createDataFrame(
        [(1, D(2020, 5, 1), "late"), (1, D(2020, 7, 1), "new"), (3, D(2020, 4, 1), "first")], "k int, d date, v string"
    )
    merged = scd.merge_timestamp(history, batch, ("k",), "d")
    got = sorted((r.k, r.valid_from, r.v, r.valid_to) for r in merged.collect())
    assert got == [
        (1, D(2020, 6, 1), "a", D(2020, 7, 1)), (1, D(2020, 7, 1), "new", None),
        (2, D(2020, 6, 1), "b", None), (3, D(2020, 4, 1), "first", None),
    ]


def test_snapshot_merge_month_loses_late_rows(typed_small):
    merged = hist.snapshot_merge_month(typed_small, "2020-12-01")
    assert scd.check_history(merged, hist.HOST_KEY) == (0, 0)
    months = F.to_date(F.concat(F.substring("source_file", 4, 4), F.lit("-"), F.substring("source_file", 1, 2),
                                F.lit("-01")))
    upto = typed_small.where(months <= F.lit("2020-12-01").cast("date")).select("host_id", "scraped_date")
    assert merged.join(upto, ["host_id", "scraped_date"], "left_anti").count() == 0
    full = hist.host_snapshot(typed_small.where(months <= F.lit("2020-12-01").cast("date")))
    assert merged.count() <= full.count()


def test_same_day_join_equals_range_join(spark, sf0001):
    from lodgeflow.plans import marts as mt

    t = lst.typed_listing(jobs.raw_listing(spark, sf0001), with_hashes=True)
    fact = lst.silver_fact_listing(t).cache()
    general = mt.with_host(mt.with_property(fact, hist.property_snapshot(t)), hist.host_snapshot(t))
    same_day = mt.same_day_host(mt.same_day_property(fact, hist.property_versions(t)), hist.host_versions(t))
    assert general.count() == fact.count()
    assert rows_of(general, general.columns) == rows_of(same_day, general.columns)
