"""The rows that the marts are made of."""

from __future__ import annotations

import os
import tempfile

from lodgeflow import jobs
from lodgeflow.plans import history as hist
from lodgeflow.plans import listing as lst
from lodgeflow.plans import marts as mt
from tests import worked_example as ex
from tests.compare import normalise


def with_conflicts(spark):
    """The example's rows, and some that differ from them on the same date, with and without labels and ids."""
    raw = ex.raw_listing(spark)
    changed = [
        {"property_type": None, "host_name": None}, {"property_type": "NaN", "host_name": "NaN", "accommodates": "1"},
        {"property_type": "Unknown", "host_name": "Unknown", "host_since": "1/1/2001"},
        {"listing_id": "none", "host_id": None}, {"scraped_date": None}, {"has_availability": "f", "host_is_superhost": None},
    ]
    rows = [tuple((r.asDict() | change).values()) for r in raw.collect() for change in changed]
    return raw.union(spark.createDataFrame(rows, raw.schema))


def test_rows_take_the_versions_that_the_histories_keep(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with_conflicts(spark).write.parquet(os.path.join(folder, "listing_scrapes.parquet"))
    typed = jobs.typed(spark, folder, with_hashes=True)
    fact = lst.silver_fact_listing(typed, mt.KPI_MEASURES)
    for host in (hist.host_versions(typed), None):
        want = mt.mart_rows_same_day(fact, hist.property_versions(typed), host)
        got = jobs.rows_for_marts(spark, folder, with_host=host is not None)
        assert got.columns == want.columns
        assert normalise(got.collect()) == normalise(want.collect())


def test_rows_are_shuffled_once_for_each_history(spark, sf0001):
    for with_host, shuffles in ((False, 1), (True, 2)):
        plan = jobs.rows_for_marts(spark, sf0001, with_host)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == shuffles and "Join" not in plan


def test_kpis_copy_no_rows_for_distinct_counts(spark, sf0001):
    rows = jobs.rows_for_marts(spark, sf0001)
    for median in ("exact", "approx"):
        plan = mt.mart_listing_neighbourhood(rows, median)._jdf.queryExecution().executedPlan().toString()
        assert "Expand" not in plan


def test_stored_typed_rows_leave_out_known_hashes(spark):
    kept = jobs._kept_typed(with_conflicts(spark))
    assert kept.where("(host_name != 'Unknown' AND host_hash IS NOT NULL) OR (property_type != 'Unknown' AND property_id IS NOT NULL)").count() == 0
    want = lst.typed_listing(with_conflicts(spark), with_hashes=True)
    for build in (hist.host_snapshot, hist.property_snapshot):
        assert normalise(build(kept).collect()) == normalise(build(want).collect())
