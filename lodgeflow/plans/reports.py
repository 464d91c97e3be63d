"""Monthly reports over the listing fact and its point-in-time attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions import month_label, month_start, pct_change, safe_ratio
from lodgeflow.plans.marts import WINDOW_NIGHTS, stays



def _active():
    """Rows whose point-in-time availability flag is true."""
    return F.col("has_availability") == F.lit(True)


def city_month_summary(rows: DataFrame) -> DataFrame:
    """Whole-city totals per month (rows carry the point-in-time availability flag)."""
    active_price = F.when(_active(), F.col("price"))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("listing_id").alias("listings"),
        F.count(F.when(_active(), F.lit(1))).alias("active_rows"),
        F.countDistinct("host_id").alias("hosts"),
        F.coalesce(F.sum(F.when(_active(), stays())), F.lit(0)).cast("double").alias("total_stays"),
        F.coalesce(F.sum(F.when(_active(), stays() * F.col("price"))), F.lit(0)).cast("double").alias("active_revenue"),
        F.median(active_price).alias("median_price_active"),
    )


def host_portfolio_by_month(rows: DataFrame) -> DataFrame:
    """Per host and month: listings, neighbourhoods, active rows and revenue (all rows)."""
    return rows.where(F.col("host_id").isNotNull()).groupBy("host_id", "month").agg(
        F.countDistinct("listing_id").alias("listings"),
        F.countDistinct("listing_neighbourhood").alias("neighbourhoods"),
        F.count(F.when(_active(), F.lit(1))).alias("active_rows"),
        F.sum(F.col("price") * stays()).cast("double").alias("estimated_revenue"),
    )


def listing_lifecycle(typed: DataFrame) -> DataFrame:
    """Per listing: first and last scrape month, months present and months skipped.

    A listing has few rows of a month, so counting distinct values before the
    shuffle would hold nearly all of a task's rows, one copy for each count.
    Here a listing's rows come together first; in order, each value counts once.
    """
    dated = typed.where(F.col("scraped_date").isNotNull())
    rows = dated.select("listing_id", month_start("scraped_date").alias("month"), "host_id")

    def first_of(value: str) -> Column:
        before = F.lag(value).over(Window.partitionBy("listing_id").orderBy(value))
        return F.col(value).isNotNull() & ~F.col(value).eqNullSafe(before)

    marked = rows.withColumn("new_month", first_of("month")).withColumn("new_host", first_of("host_id"))
    agg = marked.groupBy("listing_id").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count_if("new_month").cast("int").alias("months_present"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if("new_host").alias("host_count"),
    )
    span = F.months_between("last_month", "first_month").cast("int") + 1
    return agg.select(
        "listing_id", "first_month", "last_month", "months_present",
        (span - F.col("months_present")).alias("months_skipped"), "rows", "host_count",
    )


def listing_price_changes(fact: DataFrame) -> DataFrame:
    """Each listing's mean monthly price against its latest earlier month present."""
    monthly = (
        fact.where(F.col("scraped_date").isNotNull())
        .groupBy("listing_id", month_start("scraped_date").alias("month"))
        .agg(F.avg("price").alias("price"))
    )
    w = Window.partitionBy("listing_id").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_price = F.lag("price").over(w)
    return monthly.select(
        "listing_id", "month", "price",
        prev_month.alias("previous_month"),
        prev_price.alias("previous_price"),
        pct_change(F.col("price"), prev_price).alias("pct_change"),
    )


def neighbourhood_active_revenue(rows: DataFrame) -> DataFrame:
    return rows.groupBy("listing_neighbourhood", "month").agg(
        F.coalesce(F.sum(F.when(_active(), stays() * F.col("price"))), F.lit(0)).cast("double").alias("active_revenue")
    )


def top_neighbourhoods_by_month(rows: DataFrame, k: int = 3) -> DataFrame:
    """The k neighbourhoods with the largest active revenue in each month.

    The ranking window is partitioned by month and runs over one row per
    neighbourhood and month, never over raw rows.
    """
    rev = neighbourhood_active_revenue(rows)
    w = Window.partitionBy("month").orderBy(
        F.col("active_revenue").desc(), F.col("listing_neighbourhood").asc_nulls_last()
    )
    ranked = rev.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        month_label("month").alias("month_year"), F.col("rank").cast("int").alias("rank"),
        "listing_neighbourhood", "active_revenue",
    )


def review_scores_by_neighbourhood(rows: DataFrame) -> DataFrame:
    """Monthly mean of each review score per listing neighbourhood, all rows."""
    names = ("rating", "accuracy", "cleanliness", "checkin", "communication", "value")
    return rows.groupBy("listing_neighbourhood", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(f"review_scores_{n}").alias(f"avg_{n}") for n in names],
    ).select(
        "listing_neighbourhood", month_label("month").alias("month_year"), "rows",
        *[f"avg_{n}" for n in names],
    )


def occupancy_rate_by_neighbourhood(rows: DataFrame) -> DataFrame:
    """Booked share of the next 30 nights for active rows, per neighbourhood and month."""
    agg = rows.groupBy("listing_neighbourhood", "month").agg(
        F.count(F.when(_active(), F.lit(1))).alias("active_rows"),
        F.coalesce(F.sum(F.when(_active(), stays())), F.lit(0)).cast("double").alias("booked_nights"),
    )
    return agg.select(
        "listing_neighbourhood", month_label("month").alias("month_year"), "active_rows", "booked_nights",
        safe_ratio(F.col("booked_nights"), F.col("active_rows") * WINDOW_NIGHTS, 100.0).alias("occupancy_rate"),
    )


# A host running at least this many distinct listings in a month counts as commercial.
COMMERCIAL_HOST_LISTINGS = 10


def commercial_host_share(rows: DataFrame, commercial_listings: int = COMMERCIAL_HOST_LISTINGS) -> DataFrame:
    """Per month: how much estimated revenue comes from hosts running several
    listings, from commercial hosts and from the single largest host.

    Revenue is first summed per host and month (a partial aggregate, so a
    host holding many rows is combined before the shuffle), then per month.
    """
    per_host = rows.where(F.col("host_id").isNotNull()).groupBy("month", "host_id").agg(
        F.countDistinct("listing_id").alias("__listings"),
        F.coalesce(F.sum(F.col("price") * stays()), F.lit(0)).cast("double").alias("__revenue"),
    )
    multi = F.col("__listings") >= 2
    commercial = F.col("__listings") >= commercial_listings
    agg = per_host.groupBy("month").agg(
        F.count(F.lit(1)).alias("hosts"),
        F.count(F.when(multi, F.lit(1))).alias("multi_listing_hosts"),
        F.count(F.when(commercial, F.lit(1))).alias("commercial_hosts"),
        F.sum("__revenue").alias("total_revenue"),
        F.coalesce(F.sum(F.when(multi, F.col("__revenue"))), F.lit(0.0)).alias("__multi"),
        F.coalesce(F.sum(F.when(commercial, F.col("__revenue"))), F.lit(0.0)).alias("__commercial"),
        F.max("__revenue").alias("__largest"),
    )
    return agg.select(
        "month", "hosts", "multi_listing_hosts", "commercial_hosts", "total_revenue",
        safe_ratio(F.col("__multi"), F.col("total_revenue"), 100.0).alias("multi_listing_revenue_share"),
        safe_ratio(F.col("__commercial"), F.col("total_revenue"), 100.0).alias("commercial_revenue_share"),
        safe_ratio(F.col("__largest"), F.col("total_revenue"), 100.0).alias("largest_host_revenue_share"),
    )


def listing_churn_by_month(typed: DataFrame) -> DataFrame:
    """Per scrape month: listings present, new (first month seen), returning
    after at least one absent month, and departed (present the month before,
    absent now).  Months are those with any dated row.

    The window runs per listing over its distinct months, never over raw rows.
    """
    present = (
        typed.where(F.col("scraped_date").isNotNull() & F.col("listing_id").isNotNull())
        .select("listing_id", month_start("scraped_date").alias("month"))
        .distinct()
    )
    w = Window.partitionBy("listing_id").orderBy("month")
    seq = present.select(
        "listing_id", "month",
        F.lag("month").over(w).alias("__prev"),
        F.lead("month").over(w).alias("__next"),
    )
    arrivals = seq.groupBy("month").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(F.col("__prev").isNull(), F.lit(1))).alias("new_listings"),
        F.count(F.when(F.col("__prev") < F.add_months("month", -1), F.lit(1))).alias("returning_listings"),
    )
    gone_in = F.add_months("month", 1)
    departures = (
        seq.where(F.col("__next").isNull() | (F.col("__next") > gone_in))
        .groupBy(gone_in.alias("month"))
        .agg(F.count(F.lit(1)).alias("departed_listings"))
    )
    return arrivals.join(departures, "month", "left").select(
        "month", "listings", "new_listings", "returning_listings",
        F.coalesce(F.col("departed_listings"), F.lit(0)).cast("bigint").alias("departed_listings"),
    )
