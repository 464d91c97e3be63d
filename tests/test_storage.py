"""Month-partitioned tables: one month rewritten, the others kept."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from lodgeflow.sources.storage import write_and_reread


def test_rewriting_a_month_keeps_other_months(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "fact")
    d = dt.date
    rows = [(1, 10.0, d(2020, 5, 1)), (2, 20.0, d(2020, 6, 1)), (3, 30.0, None)]
    write_and_reread(spark.createDataFrame(rows, "listing_id long, price double, month date"), path, ["month"])
    out = write_and_reread(
        spark.createDataFrame([(2, 25.0, d(2020, 6, 1))], "listing_id long, price double, month date"), path, ["month"]
    )
    got = sorted((r.listing_id, r.price, r.month) for r in out.collect())
    assert got == [(1, 10.0, d(2020, 5, 1)), (2, 25.0, d(2020, 6, 1)), (3, 30.0, None)]
    # A month filter reads only that month's folder.
    plan = out.where("month = DATE'2020-05-01'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


def test_empty_table_reads_back_with_its_schema(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "fact")
    empty = spark.createDataFrame([], "listing_id long, month date")
    out = write_and_reread(empty, path, ["month"])
    assert out.columns == ["listing_id", "month"] and out.count() == 0
