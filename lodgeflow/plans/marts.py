"""Monthly KPI marts.

Each fact row is placed in the month of its own scrape date and takes the
property and host attributes valid on that date (point-in-time joins), so a
row is counted exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions import month_label, month_start, pct_change, safe_ratio
from lodgeflow.operators.joins import point_in_time_join
from lodgeflow.plans.lookups import PASSTHROUGH_AREAS

PROPERTY_FACT_ATTRIBUTES = ("listing_neighbourhood", "property_type", "room_type", "accommodates", "has_availability")
HOST_FACT_ATTRIBUTES = ("host_name", "host_is_superhost", "host_neighbourhood")

# The fact's measures that the monthly KPIs and revenue reports use.
KPI_MEASURES = ("price", "availability_30", "review_scores_rating")

# Nights in the availability window; stays are nights not available.
WINDOW_NIGHTS = 30


def with_property(fact: DataFrame, property_history: DataFrame) -> DataFrame:
    """Fact rows with the property attributes valid on their scrape date."""
    return point_in_time_join(fact, property_history, "listing_id", "scraped_date", PROPERTY_FACT_ATTRIBUTES)


def with_host(fact: DataFrame, host_history: DataFrame) -> DataFrame:
    """Fact rows with the host attributes valid on their scrape date."""
    return point_in_time_join(fact, host_history, "host_id", "scraped_date", HOST_FACT_ATTRIBUTES)


def mart_rows(fact: DataFrame, property_history: DataFrame, host_history: DataFrame | None) -> DataFrame:
    """Dated fact rows with point-in-time property (and host) attributes and their month."""
    rows = with_property(fact.where(F.col("scraped_date").isNotNull()), property_history)
    if host_history is not None:
        rows = with_host(rows, host_history)
    return rows.withColumn("month", month_start("scraped_date"))


def same_day_property(fact: DataFrame, property_versions: DataFrame) -> DataFrame:
    """``with_property`` for a fact and versions built from the same typed rows."""
    return fact.join(
        property_versions.select("listing_id", "scraped_date", *PROPERTY_FACT_ATTRIBUTES),
        ["listing_id", "scraped_date"], "left",
    ).select(*fact.columns, *PROPERTY_FACT_ATTRIBUTES)


def same_day_host(fact: DataFrame, host_versions: DataFrame) -> DataFrame:
    """``with_host`` for a fact and versions built from the same typed rows."""
    return fact.join(
        host_versions.select("host_id", "scraped_date", *HOST_FACT_ATTRIBUTES), ["host_id", "scraped_date"], "left"
    ).select(*fact.columns, *HOST_FACT_ATTRIBUTES)


def mart_rows_same_day(fact: DataFrame, property_versions: DataFrame, host_versions: DataFrame | None) -> DataFrame:
    """``mart_rows`` when the histories were built from the same typed rows as the fact.

    Then every dated fact row's own (key, scrape date) starts a version, and
    the version valid on that date is exactly that one, so the point-in-time
    join becomes an equi-join on (key, scrape date) against the per-day
    versions (before validity is added).  It needs no interval test and no
    validity window, and a host holding many rows is spread over its scrape
    dates instead of sitting on one join key.
    """
    rows = same_day_property(fact.where(F.col("scraped_date").isNotNull()), property_versions)
    if host_versions is not None:
        rows = same_day_host(rows, host_versions)
    return rows.withColumn("month", month_start("scraped_date"))


def with_day_version(typed: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Typed rows with ``attributes`` as the key's version of their own scrape date has them.

    The version is the one that the histories keep: the least row of that key
    and date by ``attributes`` in order.  One shuffle brings a key's rows of a
    date together, so neither rows nor versions have to be stored or joined.
    Rows without a key have no version.
    """
    day = Window.partitionBy(key, "scraped_date")
    version = F.when(F.col(key).isNotNull(), F.min(F.struct(*attributes)).over(day))
    others = [c for c in typed.columns if c not in attributes]
    return typed.withColumn("__version", version).select(*others, *[F.col("__version")[a].alias(a) for a in attributes])


def stays() -> Column:
    return F.lit(WINDOW_NIGHTS) - F.col("availability_30")


def _with_middle_price(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add ``__middle``: the price of the row that reaches half of its group's active prices, else NULL."""
    prices = Window.partitionBy(*group, "__of_price")
    n = F.when(F.col("__price").isNotNull(), F.col("__active")).otherwise(0)
    upto, half = F.sum(n).over(prices.orderBy("__price")), F.ceil(F.sum(n).over(prices) / 2)
    return counts.withColumn("__middle", F.when((upto - n < half) & (half <= upto), F.col("__price")))


def monthly_kpis(
    rows: DataFrame,
    keys: Sequence[str],
    price_names: Sequence[str] = ("min_price_active", "max_price_active", "median_price_active", "avg_price_active"),
    median: str = "exact",
) -> DataFrame:
    """The twelve monthly KPIs per group and month.

    Counts are rows, repeats included; prices, rating, stays and revenue are
    over active rows; hosts over all rows.  The percentage changes compare a
    group's count with its latest earlier month present.  ``median`` is
    "exact" (a map of each group's prices and their counts) or "approx" (the
    price at the middle place, found without holding a group's prices).

    Rows are first summed for each host and counted for each price of a group.
    Both are plain sums, combined before the shuffle, so that neither hosts nor
    prices are told apart among sorted rows.
    """
    active = F.col("has_availability") == F.lit(True)
    group, rating = (*keys, "month"), F.when(active, F.col("review_scores_rating"))
    # Each row comes once for its host and once for its price, which takes the sums as it has fewer values.
    of_price = F.col("__of_price")
    twice = rows.withColumn("__of_price", F.explode(F.array(F.lit(True), F.lit(False))))
    host = F.when(~of_price, F.col("host_id")).alias("__host")
    parts = twice.groupBy(*group, "__of_price", host, F.when(of_price & active, F.col("price")).alias("__price")).agg(
        F.max(F.when(~of_price, F.col("host_is_superhost"))).alias("__superhost"),
        F.count(F.when(of_price, F.lit(1))).alias("__rows"),
        F.count(F.when(of_price & active, F.lit(1))).alias("__active"),
        F.sum(F.when(of_price, rating)).alias("__rating"),
        F.count(F.when(of_price, rating)).alias("__rated"),
        F.sum(F.when(of_price & active, stays())).alias("__stays"),
        F.sum(F.when(of_price & active, stays() * F.col("price"))).alias("__revenue"),
    )
    if median == "exact":
        middle = F.percentile("__price", 0.5, F.col("__active"))
    else:
        parts, middle = _with_middle_price(parts, group), F.max("__middle")
    price = F.col("__price")
    agg = parts.groupBy(*group).agg(
        F.sum("__rows").alias("__rows"),
        F.sum("__active").alias("__active"),
        F.min(price).alias(price_names[0]),
        F.max(price).alias(price_names[1]),
        middle.cast("double").alias(price_names[2]),
        safe_ratio(F.sum(price * F.col("__active")), F.sum(F.when(price.isNotNull(), F.col("__active")))).alias(price_names[3]),
        F.count("__host").alias("number_of_distinct_hosts"),
        F.count(F.when(F.col("__superhost"), F.col("__host"))).alias("__superhosts"),
        safe_ratio(F.sum("__rating"), F.sum("__rated")).alias("avg_review_score_rating"),
        F.coalesce(F.sum("__stays"), F.lit(0.0)).cast("double").alias("total_number_of_stays"),
        F.sum("__revenue").alias("__revenue"),
    )
    w = Window.partitionBy(*keys).orderBy("month")
    inactive = F.col("__rows") - F.col("__active")
    return agg.select(
        *keys,
        month_label("month").alias("month_year"),
        safe_ratio(F.col("__active"), F.col("__rows"), 100.0).alias("active_listing_rate"),
        *price_names,
        "number_of_distinct_hosts",
        safe_ratio(F.col("__superhosts"), F.col("number_of_distinct_hosts"), 100.0).alias("superhost_rate"),
        "avg_review_score_rating",
        pct_change(F.col("__active"), F.lag("__active").over(w)).alias("percentage_change_active"),
        pct_change(inactive, F.lag(inactive).over(w)).alias("percentage_change_inactive"),
        "total_number_of_stays",
        safe_ratio(F.coalesce(F.col("__revenue"), F.lit(0.0)), F.col("__active")).alias(
            "avg_estimated_revenue_per_active_listing"
        ),
    )


def mart_listing_neighbourhood(rows: DataFrame, median: str = "exact") -> DataFrame:
    """KPIs per listing neighbourhood and month."""
    return monthly_kpis(rows, ("listing_neighbourhood",), median=median)


def mart_property_type(rows: DataFrame) -> DataFrame:
    """KPIs per property type, room type, guest capacity and month."""
    return monthly_kpis(
        rows, ("property_type", "room_type", "accommodates"),
        price_names=("min_price", "max_price", "median_price", "avg_price"),
    )


def host_area_rows(rows: DataFrame, dim_suburb: DataFrame) -> DataFrame:
    """Fact rows placed in the area of their host's neighbourhood.

    'Unknown' and 'Overseas' stay themselves; other neighbourhoods take the
    area of every suburb row of that name (a suburb listed twice or under
    two areas counts the row more than once), else NULL.  The suburb lookup
    is of fixed size and broadcast after a size check.
    """
    suburbs = dim_suburb.select(F.col("suburb_name").alias("__suburb"), F.col("lga_name").alias("__lga"))
    hn = F.col("host_neighbourhood")
    cond = (hn == F.col("__suburb")) & ~hn.isin(*PASSTHROUGH_AREAS)
    joined = rows.join(suburbs, cond, "left")
    area = F.when(hn.isin(*PASSTHROUGH_AREAS), hn).otherwise(F.col("__lga"))
    return joined.withColumn("host_neighbourhood_lga", area).drop("__suburb", "__lga")


def mart_host_neighbourhood(rows: DataFrame, dim_suburb: DataFrame) -> DataFrame:
    """Distinct hosts, revenue (inactive listings included) and revenue per host
    by the area of the host's neighbourhood and month."""
    placed = host_area_rows(rows, dim_suburb)
    agg = placed.groupBy("host_neighbourhood_lga", "month").agg(
        F.countDistinct("host_id").alias("number_of_distinct_hosts"),
        F.sum(F.col("price") * stays()).cast("double").alias("estimated_revenue"),
    )
    return agg.select(
        "host_neighbourhood_lga",
        month_label("month").alias("month_year"),
        "number_of_distinct_hosts",
        "estimated_revenue",
        safe_ratio(F.col("estimated_revenue"), F.col("number_of_distinct_hosts")).alias("estimated_revenue_per_host"),
    )


def with_area_code(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the area code whose title-cased name equals the listing neighbourhood,
    and the scrape month."""
    dim = codes.select(F.col("lga_name").alias("__lga_name"), F.col("lga_code"))
    joined = rows.join(dim, rows["listing_neighbourhood"] == dim["__lga_name"], "left").drop("__lga_name")
    return joined.withColumn("month", month_start("scraped_date"))
