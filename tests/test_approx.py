"""Approximate medians stay within the promised rank error."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodgeflow import jobs
from lodgeflow.plans.listing import approx_listing_column_medians
from lodgeflow.plans.schemas import FACT_MEASURES


def rank_ok(values, m, tol=0.01):
    values = sorted(values)
    n = len(values)
    if n == 0:
        return m is None
    lo = sum(1 for v in values if v < m)
    hi = sum(1 for v in values if v <= m)
    target = n / 2
    return m in values and (lo - tol * n <= target <= hi + tol * n)


def test_column_medians_rank(spark, sf001):
    approx = jobs.approx_listing_column_medians(spark, sf001).first()
    typed = jobs.typed(spark, sf001)
    for m in FACT_MEASURES:
        values = [r[0] for r in typed.select(F.col(m).cast("double")).where(F.col(m).isNotNull()).collect()]
        assert rank_ok(values, approx[f"median_{m}"]), m


def test_mart_median_rank_and_other_columns_exact(spark, sf001):
    exact = jobs.mart_listing_neighbourhood(spark, sf001)
    approx = jobs.approx_mart_listing_neighbourhood(spark, sf001)
    key = ["listing_neighbourhood", "month_year"]
    others = [c for c in exact.columns if c not in key + ["median_price_active"]]
    diff = exact.select(*key, *others).exceptAll(approx.select(*key, *others))
    assert diff.count() == 0
    rows = jobs.rows_for_marts(spark, sf001)
    prices = (
        rows.where(F.col("has_availability") == F.lit(True))
        .groupBy("listing_neighbourhood", F.date_format("month", "MM-yyyy").alias("month_year"))
        .agg(F.collect_list("price").alias("prices"))
    )
    checked = approx.join(prices, key, "left").collect()
    for r in checked:
        assert rank_ok(r.prices or [], r.median_price_active), (r.listing_neighbourhood, r.month_year)


def test_column_medians_do_not_depend_on_the_split(spark, sf001):
    typed = jobs.typed(spark, sf001).withColumn("price", F.col("price") * F.rand(7))
    kept = typed.select(*FACT_MEASURES).persist()
    assert len({approx_listing_column_medians(kept.repartition(n)).first() for n in (1, 3, 40)}) == 1
    kept.unpersist()


def test_marts_store_only_the_measures_they_use(spark, sf0001):
    rows = jobs.rows_for_marts(spark, sf0001)
    assert {"price", "availability_30", "review_scores_rating"} <= set(rows.columns)
    assert not {"number_of_reviews", "review_scores_value"} & set(rows.columns)
