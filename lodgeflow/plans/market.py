"""Reports on the letting market: who earns the revenue, what prices do, and
how the lets press on housing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions import month_start, safe_ratio
from lodgeflow.operators.joins import join_groups
from lodgeflow.operators.ranks import group_medians, values_at_ranks
from lodgeflow.plans.marts import stays

AREA_MONTH = ("listing_neighbourhood", "month")
ENTIRE_HOME = "Entire home/apt"


def revenue_by_host(rows: DataFrame) -> DataFrame:
    """Each host's estimated revenue per area and month, active rows or not."""
    return rows.where(F.col("host_id").isNotNull()).groupBy(*AREA_MONTH, "host_id").agg(
        F.coalesce(F.sum(F.col("price") * stays()), F.lit(0)).cast("double").alias("revenue")
    )


def host_revenue_concentration(by_host: DataFrame) -> DataFrame:
    """Shares of an area's monthly revenue earned by its top 1 % of hosts and its top ten.

    ``by_host`` is the stored result of ``revenue_by_host``.  The revenue at
    which the top begins is looked up by rank, so no task sorts the hosts of a
    large area; hosts tied there count as often as there is room for them.
    """
    n = F.count(F.lit(1))
    top = {"1pct": lambda n: F.ceil(n / 100), "10": lambda n: F.least(n, F.lit(10))}
    cuts = values_at_ranks(
        by_host, AREA_MONTH, "revenue",
        {f"__cut_{name}": lambda n, size=size: n - size(n) + 1 for name, size in top.items()},
    )
    revenue = F.col("revenue")

    def top_revenue(name: str):
        cut = F.col(f"__cut_{name}")
        above = F.coalesce(F.sum(F.when(revenue > cut, revenue)), F.lit(0.0))
        return above + (top[name](n) - F.count(F.when(revenue > cut, 1))) * F.max(cut)

    sums = join_groups(by_host, cuts, AREA_MONTH).groupBy(*AREA_MONTH).agg(
        n.alias("hosts"), F.sum(revenue).alias("estimated_revenue"),
        *[top_revenue(name).alias(f"__top_{name}") for name in top],
    )
    earned = F.when(F.col("estimated_revenue") > 0, F.col("estimated_revenue"))
    return sums.select(
        *AREA_MONTH, "hosts", "estimated_revenue",
        F.ceil(F.col("hosts") / 100).cast("bigint").alias("top_1pct_hosts"),
        safe_ratio(F.col("__top_1pct"), earned, 100.0).alias("top_1pct_share"),
        safe_ratio(F.col("__top_10"), earned, 100.0).alias("top_10_share"),
    )


def matched_listing_price_index(price_changes: DataFrame, property_versions: DataFrame) -> DataFrame:
    """A chained price index per area from listings present in two months running.

    Each month's factor is the geometric mean of its listings' price changes;
    the index is 100 times the product of the factors so far.  A listing counts
    for the area of its latest version in the month.  Listings that come or go
    change nothing, and neither does a month without matched listings.
    """
    matched = price_changes.where(
        F.col("listing_id").isNotNull()
        & (F.col("previous_month") == F.add_months("month", -1))
        & (F.col("price") > 0) & (F.col("previous_price") > 0)
    )
    areas = property_versions.groupBy("listing_id", month_start("scraped_date").alias("month")).agg(
        F.max_by("listing_neighbourhood", "scraped_date").alias("listing_neighbourhood")
    )
    growth = F.ln(F.col("price") / F.col("previous_price"))
    monthly = matched.join(areas, ["listing_id", "month"]).groupBy(*AREA_MONTH).agg(
        F.count(F.lit(1)).alias("matched_listings"), F.avg(growth).alias("__growth")
    )
    so_far = F.sum("__growth").over(Window.partitionBy("listing_neighbourhood").orderBy("month"))
    return monthly.select(
        *AREA_MONTH, "matched_listings",
        F.exp("__growth").alias("price_relative"),
        (100 * F.exp(so_far)).alias("price_index"),
    )


def active_prices(rows: DataFrame) -> DataFrame:
    """Prices of active rows with their area, month and whether a superhost asks them."""
    return rows.where("has_availability").select(
        *AREA_MONTH, F.coalesce("host_is_superhost", F.lit(False)).alias("superhost"), "price"
    )


def superhost_price_premium(prices: DataFrame) -> DataFrame:
    """How much more superhosts ask than other hosts, by exact medians per area and month.

    ``prices`` is the stored result of ``active_prices``.  Hosts of unknown
    status count among the others.
    """
    group = [*AREA_MONTH, "superhost"]
    counts = prices.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"))
    both = join_groups(counts, group_medians(prices, group, "price"), group)

    def of(superhost: bool, column: str):
        return F.max(F.when(F.col("superhost") == superhost, F.col(column)))

    wide = both.groupBy(*AREA_MONTH).agg(
        F.coalesce(of(True, "rows"), F.lit(0)).cast("bigint").alias("superhost_rows"),
        F.coalesce(of(False, "rows"), F.lit(0)).cast("bigint").alias("other_rows"),
        of(True, "median").alias("median_price_superhost"),
        of(False, "median").alias("median_price_other"),
    )
    more = F.col("median_price_superhost") - F.col("median_price_other")
    return wide.withColumn("premium_pct", safe_ratio(more, F.col("median_price_other"), 100.0))


def housing_pressure_by_lga(rows: DataFrame, profile: DataFrame) -> DataFrame:
    """Entire homes on offer per resident, and their revenue against the long-term rent.

    Rows are summed per neighbourhood before they meet the areas of that name.
    """
    homes = rows.where(F.col("has_availability") & (F.col("room_type") == ENTIRE_HOME)).groupBy(*AREA_MONTH).agg(
        F.countDistinct("listing_id").alias("entire_homes"),
        F.avg(stays() * F.col("price")).cast("double").alias("avg_monthly_revenue"),
    )
    rent = F.col("median_rent_weekly") * 52 / 12
    return homes.join(profile, F.col("listing_neighbourhood") == F.col("lga_name")).select(
        "lga_code", "lga_name", "month", "entire_homes",
        F.col("total_persons_total").alias("residents"),
        safe_ratio(F.col("entire_homes"), F.col("total_persons_total"), 1000.0).alias("entire_homes_per_1000_residents"),
        "avg_monthly_revenue",
        rent.cast("double").alias("monthly_rent"),
        safe_ratio(F.col("avg_monthly_revenue"), rent).alias("revenue_to_rent_ratio"),
    )


# Sketches of 2^14 registers err by 0.8 % (one standard deviation) and take at most 16 KB.
SKETCH_SIZE = 14


def monthly_presence(rows: DataFrame) -> DataFrame:
    """One summary of bounded size per area and month: sketches of its hosts and listings."""
    return rows.groupBy(*AREA_MONTH).agg(
        F.hll_sketch_agg("host_id", SKETCH_SIZE).alias("hosts"),
        F.hll_sketch_agg("listing_id", SKETCH_SIZE).alias("listings"),
    )


def hosts_over_month_spans(presence: DataFrame, spans: Sequence[int] = (3, 6, 12)) -> DataFrame:
    """Different hosts and listings of each area over the last months of several spans.

    Works from the stored summaries of ``monthly_presence`` alone, so a new
    month needs its own rows only.  Months without rows add nothing.
    """
    span = F.explode(F.array(*[F.lit(s) for s in spans]))
    ends = presence.select("listing_neighbourhood", F.col("month").alias("__end"), span.alias("span_months"))
    back = F.explode(F.sequence(F.lit(0), F.col("span_months") - 1))
    needed = ends.withColumn("__back", back).select(
        "listing_neighbourhood", "__end", "span_months", F.add_months("__end", -F.col("__back")).alias("month")
    )
    return join_groups(needed, presence, AREA_MONTH).groupBy("listing_neighbourhood", "__end", "span_months").agg(
        F.hll_sketch_estimate(F.hll_union_agg("hosts")).alias("hosts"),
        F.hll_sketch_estimate(F.hll_union_agg("listings")).alias("listings"),
    ).withColumnRenamed("__end", "month")
