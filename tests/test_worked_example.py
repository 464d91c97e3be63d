"""The seven-row example, worked by hand, through fact, history and marts."""

from __future__ import annotations

import pytest
from lodgeflow.plans import history as hist
from lodgeflow.plans import listing as lst
from lodgeflow.plans import lookups as lk
from lodgeflow.plans import marts as mt
from tests import worked_example as ex


@pytest.fixture(scope="module")
def built(spark):
    raw = ex.raw_listing(spark)
    typed = lst.typed_listing(raw, with_hashes=True)
    fact = lst.silver_fact_listing(typed)
    rows = mt.mart_rows(fact, hist.property_snapshot(typed), hist.host_snapshot(typed))
    dim = lk.gold_dim_suburb(lk.silver_lga_suburb(ex.lga_suburbs(spark)), lk.silver_lga_code(ex.lga_codes(spark)))
    return raw, fact, rows, dim


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_fact_fills_from_all_rows(built):
    _, fact, _, _ = built
    rows = sorted(fact.collect(), key=lambda r: (r.listing_id, r.scraped_date))
    assert len(rows) == 5
    # Medians over all seven rows, before zero and missing prices are dropped.
    assert rows[1].availability_30 == 22.5
    assert [r for r in rows if r.listing_id == 2][0].review_scores_rating == 75.0


def test_neighbourhood_mart(built):
    _, _, rows, _ = built
    got = by_key(mt.mart_listing_neighbourhood(rows), "listing_neighbourhood", "month_year")
    assert set(got) == {("Ku-Ring-Gai", "12-2020"), ("Waverley", "12-2020"), ("Waverley", "01-2021")}
    ku = got[("Ku-Ring-Gai", "12-2020")]
    assert (ku["active_listing_rate"], ku["median_price_active"], ku["superhost_rate"]) == (100.0, 200.0, 100.0)
    assert (ku["avg_review_score_rating"], ku["total_number_of_stays"]) == (75.0, 10.0)
    assert ku["avg_estimated_revenue_per_active_listing"] == 2000.0
    w12 = got[("Waverley", "12-2020")]
    assert (w12["active_listing_rate"], w12["min_price_active"], w12["number_of_distinct_hosts"]) == (50.0, 100.0, 2)
    assert (w12["superhost_rate"], w12["avg_review_score_rating"], w12["total_number_of_stays"]) == (50.0, 90.0, 20.0)
    assert w12["percentage_change_active"] is None and w12["percentage_change_inactive"] is None
    w01 = got[("Waverley", "01-2021")]
    assert (w01["min_price_active"], w01["max_price_active"], w01["median_price_active"]) == (120.0, 280.0, 200.0)
    assert (w01["superhost_rate"], w01["avg_review_score_rating"]) == (0.0, 85.0)
    assert (w01["percentage_change_active"], w01["percentage_change_inactive"]) == (100.0, -100.0)
    assert (w01["total_number_of_stays"], w01["avg_estimated_revenue_per_active_listing"]) == (12.5, 1150.0)


def test_host_area_mart(built):
    _, _, rows, dim = built
    got = by_key(mt.mart_host_neighbourhood(rows, dim), "host_neighbourhood_lga", "month_year")
    revenue = {k: v["estimated_revenue"] for k, v in got.items()}
    assert revenue == {
        ("Unknown", "12-2020"): 9000.0, ("Unknown", "01-2021"): 1400.0,
        ("Waverley", "12-2020"): 4000.0, ("Waverley", "01-2021"): 900.0,
    }
