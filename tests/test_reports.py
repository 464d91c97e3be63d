"""Reports on listings over time."""

from __future__ import annotations

import datetime as dt

from lodgeflow.plans import reports as rp


def test_lifecycle_counts_months_and_hosts_once_without_copies_of_rows(spark):
    def day(month, of_month=1):
        return dt.date(2020, month, of_month)

    typed = spark.createDataFrame(
        [(1, day(5), 7), (1, day(5), 7), (1, day(5, 20), 8), (1, day(8), 7), (1, None, 9), (2, day(6), None), (None, day(5), 7), (None, day(6), None)],
        "listing_id long, scraped_date date, host_id long",
    )
    report = rp.listing_lifecycle(typed)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and plan.count("Exchange hashpartitioning") == 1
    assert {tuple(r) for r in report.collect()} == {
        (1, day(5), day(8), 2, 2, 4, 2), (2, day(6), day(6), 1, 0, 1, 0), (None, day(5), day(6), 2, 0, 2, 1),
    }
