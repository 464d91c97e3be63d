"""Layer databases, published tables and keyed updates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from lodgeflow.operators.joins import update_from


def test_update_from_overwrites_matched_rows_only(spark):
    d = dt.date
    target = spark.createDataFrame(
        [(1, d(2020, 5, 1), None), (1, d(2020, 6, 1), None), (2, d(2020, 5, 1), None)],
        "host_id int, scraped_date date, valid_to date",
    )
    source = spark.createDataFrame([(1, d(2020, 5, 1), d(2020, 6, 1))], "host_id int, scraped_date date, next_date date")
    out = update_from(target, source, ["host_id", "scraped_date"], {"valid_to": F.add_months("next_date", 1)})
    got = sorted((r.host_id, r.scraped_date, r.valid_to) for r in out.collect())
    assert got == [(1, d(2020, 5, 1), d(2020, 7, 1)), (1, d(2020, 6, 1), None), (2, d(2020, 5, 1), None)]
