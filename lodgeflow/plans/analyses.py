"""Analyses over the marts, the census and the lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.operators.joins import lookup_join
from lodgeflow.operators.stats import correlation
from lodgeflow.plans.lookups import census_key


def area_revenue(host_mart: DataFrame, codes: DataFrame) -> DataFrame:
    """Per area of the code lookup: its census key, total revenue over all months
    and number of month rows.  Mart areas match area names ignoring case;
    'Unknown', 'Overseas', NULL and unmatched areas drop out."""
    per_area = host_mart.groupBy(F.upper("host_neighbourhood_lga").alias("__name")).agg(
        F.sum("estimated_revenue").alias("total_lga_revenue"),
        F.count(F.lit(1)).alias("months"),
    )
    names = codes.select(
        "lga_name", "lga_code", F.upper("lga_name").alias("__name"),
        census_key(F.col("lga_code")).alias("census_key"),
    )
    return per_area.join(names, "__name", "inner").drop("__name")


def lga_revenue_totals(host_mart: DataFrame, codes: DataFrame) -> DataFrame:
    """Every area's total revenue, ranked from the largest (ties by name).

    The ranking window runs over one row per area of the fixed-size code
    lookup, so its single partition is bounded by the lookup, not the data.
    """
    rev = area_revenue(host_mart, codes)
    w = Window.orderBy(F.col("total_lga_revenue").desc(), F.col("lga_name").asc())
    return rev.select(
        "lga_name", "census_key", F.col("total_lga_revenue").cast("double").alias("total_lga_revenue"),
        "months", F.row_number().over(w).cast("int").alias("revenue_rank"),
    )


def lga_extremes_demographics(
    host_mart: DataFrame, codes: DataFrame, counts: DataFrame, medians: DataFrame, k: int = 3
) -> DataFrame:
    """The k highest- and k lowest-revenue areas with mortgage, rent and the
    counts of people aged 20 to 24.  Ranks use unrounded totals; an area in
    both lists appears once per label."""
    # Both rankings run over one row per area, which the code lookup bounds.
    ranked = area_revenue(host_mart, codes).select(
        "*",
        F.row_number().over(Window.orderBy(F.col("total_lga_revenue").desc(), F.col("lga_name").asc())).alias("__top"),
        F.row_number().over(Window.orderBy(F.col("total_lga_revenue").asc(), F.col("lga_name").asc())).alias("__last"),
    )
    labels = F.array(F.when(F.col("__top") <= k, F.lit("top")), F.when(F.col("__last") <= k, F.lit("last")))
    labelled = ranked.select("*", F.explode(F.array_compact(labels)).alias("perform_rank"))
    g02 = medians.select(F.col("lga_code_2016").alias("census_key"), "median_mortgage_repay_monthly", "median_rent_weekly")
    g01 = counts.select(F.col("lga_code_2016").alias("census_key"), "age_20_to_24_male", "age_20_to_24_female")
    out = lookup_join(lookup_join(labelled, g02, "census_key"), g01, "census_key")
    return out.select(
        "lga_name",
        F.bround("total_lga_revenue", 0).cast("double").alias("total_lga_revenue"),
        "perform_rank", "median_mortgage_repay_monthly", "median_rent_weekly",
        "age_20_to_24_male", "age_20_to_24_female",
    )


def revenue_age_correlation(host_mart: DataFrame, codes: DataFrame, medians: DataFrame) -> DataFrame:
    """Pearson correlation across areas of rounded total revenue and median age."""
    rev = area_revenue(host_mart, codes).select(
        "census_key", F.bround("total_lga_revenue", 0).cast("double").alias("revenue")
    )
    ages = medians.select(F.col("lga_code_2016").alias("census_key"), "median_age_persons")
    pairs = rev.join(ages, "census_key", "inner")
    return pairs.agg(correlation("revenue", "median_age_persons").alias("correlation_coefficient"))


def best_property_configurations(property_mart: DataFrame, k: int = 5) -> DataFrame:
    """Top k property configurations by summed monthly revenue per active listing."""
    keys = ("property_type", "room_type", "accommodates")
    totals = property_mart.groupBy(*keys).agg(
        F.round(F.sum("avg_estimated_revenue_per_active_listing"), 0).cast("double")
        .alias("total_estimated_revenue_active_listing_12m"),
        F.bround(F.sum("total_number_of_stays"), 0).cast("double").alias("total_num_of_stays_12m"),
    )
    return totals.orderBy(
        F.col("total_estimated_revenue_active_listing_12m").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in keys],
    ).limit(k)


def multi_listing_hosts(fact: DataFrame, property_history: DataFrame, dim_suburb: DataFrame) -> DataFrame:
    """Hosts with more than one listing, with distinct listings and areas.

    A listing's areas are the areas of every suburb named (ignoring case) by
    any of its property versions' neighbourhoods.
    """
    pairs = fact.where(F.col("host_id").isNotNull()).select("host_id", "listing_id").distinct()
    listing_names = property_history.select(
        "listing_id", F.upper("listing_neighbourhood").alias("__name")
    ).distinct()
    suburb_areas = dim_suburb.select(F.upper("suburb_name").alias("__name"), "lga_name").distinct()
    listing_areas = listing_names.join(suburb_areas, "__name", "inner").select(
        "listing_id", "lga_name"
    ).distinct()
    joined = pairs.join(listing_areas, "listing_id", "left")
    per_host = joined.groupBy("host_id").agg(
        F.countDistinct("listing_id").alias("num_of_listing"),
        F.countDistinct("lga_name").alias("num_of_lgas"),
    )
    return per_host.where(F.col("num_of_listing") > 1)


def revenue_vs_mortgage(host_mart: DataFrame, codes: DataFrame, medians: DataFrame) -> DataFrame:
    """Each area's mean monthly revenue per host against its median mortgage."""
    per_area = host_mart.groupBy(F.upper("host_neighbourhood_lga").alias("__name")).agg(
        F.avg("estimated_revenue_per_host").alias("avg_monthly_revenue_per_host")
    )
    names = codes.select("lga_name", F.upper("lga_name").alias("__name"),
                         census_key(F.col("lga_code")).alias("census_key"))
    areas = per_area.join(names, "__name", "inner")
    mort = medians.select(F.col("lga_code_2016").alias("census_key"), "median_mortgage_repay_monthly")
    out = lookup_join(areas, mort, "census_key")
    return out.select(
        "lga_name", "avg_monthly_revenue_per_host", "median_mortgage_repay_monthly",
        F.try_divide(F.col("avg_monthly_revenue_per_host"),
                     F.nullif(F.col("median_mortgage_repay_monthly"), F.lit(0.0))).alias("revenue_to_mortgage_ratio"),
    )


def fanout_join_size(fact: DataFrame, typed_hashed: DataFrame) -> DataFrame:
    """Size of the fact joined to every property row and host row on ids alone,
    computed from per-id row counts without building the join."""
    prop = typed_hashed.select(
        "listing_id", "scraped_date", "property_id", "listing_neighbourhood", "property_type",
        "room_type", "has_availability", "accommodates",
    ).distinct().where(F.col("listing_id").isNotNull()).groupBy("listing_id").agg(F.count(F.lit(1)).alias("__p"))
    host = typed_hashed.select(
        "host_id", "scraped_date", "host_hash", "host_name", "host_since", "host_is_superhost", "host_neighbourhood",
    ).distinct().where(F.col("host_id").isNotNull()).groupBy("host_id").agg(F.count(F.lit(1)).alias("__h"))
    # One row per host and weight meets the hosts, however many rows a host has.
    weighted = fact.groupBy("listing_id", "host_id").agg(F.count(F.lit(1)).alias("__rows")).join(prop, "listing_id", "left")
    weighted = weighted.groupBy("host_id", "__p").agg(F.sum("__rows").alias("__rows"))
    joined = weighted.join(host, "host_id", "left")
    product = F.coalesce(F.col("__p"), F.lit(1)) * F.coalesce(F.col("__h"), F.lit(1))
    return joined.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).alias("fact_rows"),
        F.coalesce(F.sum(product * F.col("__rows")), F.lit(0)).cast("bigint").alias("joined_rows"),
        F.max(product).cast("bigint").alias("max_fanout"),
    )
