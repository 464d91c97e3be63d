"""Repeated lines of landed files."""

from __future__ import annotations

import datetime as dt

from lodgeflow.operators.audit import landing_file_summary
from lodgeflow.plans.listing import distinct_listing_scrapes

COLUMNS = "listing_id string, scraped_date string, host_name string, price string, source_file string, landed_at timestamp"


def landed(spark):
    at = dt.datetime(2020, 6, 1, 12, 0, 0, 100)
    line = ("1", "2020-05-10", None, "5", "05_2020.csv", at)
    return spark.createDataFrame([
        line, line, line,
        ("1", "2020-05-10", "5", None, "05_2020.csv", at),
        (*line[:5], at.replace(microsecond=101)),
        ("2", "2020-04-30", "a", "5", "05_2020.csv", at),
        ("2", "2020-02-30", "a", "5", "05_2020.csv", at), ("2", "2020-02-30", "a", "5", "05_2020.csv", at),
    ], COLUMNS)


def test_lines_differ_by_any_column(spark):
    rows = landed(spark)
    summary = landing_file_summary(rows)
    r = summary.first()
    assert (r.row_count, r.distinct_rows, r.repeated_rows, r.listing_count) == (8, 5, 3, 2)
    assert (r.off_month_rows, r.bad_date_rows, r.landed_at.microsecond) == (1, 2, 100)
    assert distinct_listing_scrapes(rows).count() == 5


def test_whole_lines_are_shuffled_once_or_not_at_all(spark):
    rows = landed(spark)
    plan = distinct_listing_scrapes(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") > plan.rindex("HashAggregate")
    exchanges = [x for x in landing_file_summary(rows)._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in x]
    assert exchanges and not any("host_name" in x for x in exchanges)
