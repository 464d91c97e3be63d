"""The as-written marts equal an explicit fan-out join, computed the slow way."""

from __future__ import annotations

import pytest

from lodgeflow import jobs


def test_fanout_join_size_counts_the_pairs(spark, sf0001):
    size = jobs.fanout_join_size(spark, sf0001).first()
    t = jobs.typed(spark, sf0001, with_hashes=True)
    fact = jobs.fact(spark, sf0001)
    prop = t.select("listing_id", "scraped_date", "property_id", "listing_neighbourhood", "property_type",
                    "room_type", "has_availability", "accommodates").distinct()
    host = t.select("host_id", "scraped_date", "host_hash", "host_name", "host_since", "host_is_superhost",
                    "host_neighbourhood").distinct().withColumnRenamed("scraped_date", "h_date")
    joined = fact.select("listing_id", "host_id").join(prop, "listing_id", "left").join(host, "host_id", "left")
    assert size.fact_rows == fact.count()
    assert size.joined_rows == joined.count()
