"""Listing models: typing of raw rows, fill statistics and the listing fact.

Raw listing rows are all text.  ``typed_listing`` parses them once; the fact,
the histories and every report start from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions import (
    file_month,
    is_missing,
    label_or_default,
    md5_or_null,
    month_start,
    parse_day_first_date,
    parse_decimal,
    parse_flag,
    parse_iso_date,
    parse_whole_number,
    title_case,
    title_label,
)
from lodgeflow.operators.stats import column_medians, statistics_row
from lodgeflow.plans.schemas import FACT_MEASURES, REVIEW_SCORES

# Measures with a fraction, read in one step.
DECIMAL_MEASURES = ("accommodates", "price", *REVIEW_SCORES)


def typed_listing(raw: DataFrame, with_hashes: bool = False) -> DataFrame:
    """One typed row per raw listing row, repeats kept.

    Missing tokens become NULL; ids and counts are whole numbers ('12.0' is 12);
    price, capacity and scores are decimals; dates must be real dates in their
    one accepted shape; flags are exactly 't' or 'f'; labels default to
    'Unknown' and neighbourhood names are title-cased.  ``with_hashes`` adds
    ``host_hash`` and ``property_id``, the MD5 of the raw host name and
    property type, which the histories carry.

    The decimals are read as one array: with an expression for each, the code
    that Spark generates for a row gets too long for the JVM to compile.
    """
    c = F.col
    parsed = raw.withColumn("__decimals", F.transform(F.array(*DECIMAL_MEASURES), parse_decimal))
    decimals = {m: c("__decimals")[i].alias(m) for i, m in enumerate(DECIMAL_MEASURES)}
    cols = [
        parse_whole_number("listing_id").alias("listing_id"),
        parse_whole_number("scrape_id").alias("scrape_id"),
        parse_iso_date("scraped_date").alias("scraped_date"),
        parse_whole_number("host_id").alias("host_id"),
        label_or_default("host_name").alias("host_name"),
        parse_day_first_date("host_since").alias("host_since"),
        parse_flag("host_is_superhost").alias("host_is_superhost"),
        title_label("host_neighbourhood").alias("host_neighbourhood"),
        title_label("listing_neighbourhood").alias("listing_neighbourhood"),
        label_or_default("property_type").alias("property_type"),
        label_or_default("room_type").alias("room_type"),
        decimals["accommodates"],
        decimals["price"],
        parse_flag("has_availability").alias("has_availability"),
        parse_whole_number("availability_30").alias("availability_30"),
        parse_whole_number("number_of_reviews").alias("number_of_reviews"),
    ]
    cols += [decimals[s] for s in REVIEW_SCORES]
    passthrough = [c(x) for x in ("source_file", "landed_at") if x in raw.columns]
    if with_hashes:
        passthrough += [
            md5_or_null("host_name").alias("host_hash"),
            md5_or_null("property_type").alias("property_id"),
        ]
    return parsed.select(*cols, *passthrough)


def listing_column_medians(typed: DataFrame, measures: Sequence[str] = FACT_MEASURES) -> DataFrame:
    """One row: the exact median of each of the nine fact measures, or of those named, over all rows."""
    return column_medians(typed, measures, prefix="median_")


def approx_listing_column_medians(typed: DataFrame, buckets_per_unit: int = 100) -> DataFrame:
    """One row of approximate medians for inputs too large for exact value maps.

    Values are counted in buckets with fixed edges, ``buckets_per_unit`` to each
    step of e on a logarithmic scale.  The median is the value at its place
    within the bucket that holds it, so only that bucket's values are told
    apart.  Counts don't depend on how the input is split, so neither does the
    result.
    """
    value = F.col("m.value")
    measures = typed.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("name"), F.col(m).cast("double").alias("value")) for m in FACT_MEASURES])).alias("m")
    ).where(value.isNotNull()).select(
        "m.*", (F.signum(value) * F.floor(F.log1p(F.abs(value)) * buckets_per_unit)).cast("long").alias("bucket")
    )
    bucket = _holding_median(measures.groupBy("name", "bucket").count(), "bucket")
    inside = measures.join(bucket, ["name", "bucket"]).groupBy("name", "value", "before", "total").count()
    medians = _holding_median(inside, "value").groupBy().pivot("name", list(FACT_MEASURES)).agg(F.first("value"))
    return medians.select(*[F.col(m).alias(f"median_{m}") for m in FACT_MEASURES])


def _holding_median(counts: DataFrame, order: str) -> DataFrame:
    """For each name the row in whose range, by ``order``, half of all values are reached.

    Rows may come with the values ``before`` them and the ``total``; both are returned.
    """
    by_name = Window.partitionBy("name")
    before = F.sum("count").over(by_name.orderBy(order)) - F.col("count")
    if "total" in counts.columns:
        before, total = before + F.col("before"), F.col("total")
    else:
        total = F.sum("count").over(by_name)
    placed = counts.select("name", order, "count", before.alias("before"), total.alias("total"))
    half = F.ceil(F.col("total") / 2)
    return placed.where((F.col("before") < half) & (half <= F.col("before") + F.col("count"))).drop("count")


FACT_COLUMNS = (
    "listing_id",
    "scrape_id",
    "host_id",
    "scraped_date",
) + FACT_MEASURES


def silver_fact_listing(
    typed: DataFrame, measures: Sequence[str] = FACT_MEASURES, more: Sequence[str] = ()
) -> DataFrame:
    """The listing fact: one row per typed row with a non-zero price.

    Medians are taken over *all* typed rows before the price filter, so a
    dropped row still moves the fill values; price itself is never filled.
    The one-row statistics are fetched once and enter the plan as literals.
    ``measures`` leaves out those that a report doesn't use; ``more`` names
    other columns to keep as they are.
    """
    filled = [m for m in measures if m != "price"]
    medians = statistics_row(listing_column_medians(typed, filled))
    fact = typed.where(F.col("price").isNotNull() & (F.col("price") != 0))
    return fact.select(
        "listing_id",
        "scrape_id",
        "host_id",
        "scraped_date",
        F.col("price"),
        *[
            F.coalesce(F.col(m).cast("double"), F.lit(medians[f"median_{m}"]).cast("double")).alias(m)
            for m in filled
        ],
        *more,
    )


def gold_fact_listing(fact: DataFrame) -> DataFrame:
    """The fact with its scrape month, the partition column of the stored table."""
    return fact.withColumn("month", month_start("scraped_date"))


def distinct_listing_scrapes(raw: DataFrame) -> DataFrame:
    """One copy of each distinct raw line; rows differing in any column are kept.

    Equal lines are brought together first.  Few lines repeat, so looking for
    repeats before the shuffle would hold, and spill, nearly all of a task's lines.
    """
    return raw.repartition(*raw.columns).distinct()


def late_scrape_rows(raw: DataFrame) -> DataFrame:
    """Rows whose valid scrape date lies in another month than their file's month."""
    scraped = parse_iso_date("scraped_date")
    df = raw.select(
        parse_whole_number("listing_id").alias("listing_id"),
        scraped.alias("scraped_date"),
        month_start(scraped).alias("scrape_month"),
        file_month("source_file").alias("file_month"),
        "source_file",
    )
    return df.where(
        F.col("scraped_date").isNotNull() & ~F.col("scrape_month").eqNullSafe(F.col("file_month"))
    ).withColumn(
        "months_late", F.months_between("file_month", "scrape_month").cast("int")
    )


def title_case_place_names(listing: DataFrame, lga_codes: DataFrame, lga_suburbs: DataFrame) -> DataFrame:
    """Every distinct raw place name with its title-case form."""
    names = (
        lga_codes.select(F.col("lga_name").alias("raw_name"))
        .unionByName(lga_suburbs.select(F.col("lga_name").alias("raw_name")))
        .unionByName(lga_suburbs.select(F.col("suburb_name").alias("raw_name")))
        .unionByName(listing.select(F.col("host_neighbourhood").alias("raw_name")))
        .unionByName(listing.select(F.col("listing_neighbourhood").alias("raw_name")))
    )
    return (
        names.where(F.col("raw_name").isNotNull())
        .distinct()
        .select("raw_name", title_case("raw_name").alias("title_name"))
    )


def parse_host_since_dates(raw: DataFrame) -> DataFrame:
    """Every distinct non-null host-since text with its day-first date."""
    return (
        raw.select(F.col("host_since").alias("raw_text"))
        .where(F.col("raw_text").isNotNull())
        .distinct()
        .select("raw_text", parse_day_first_date("raw_text").alias("host_since"))
    )


# Rules the warehouse relies on; each gives the rule name and a "broken" test.
def _validation_rules() -> list[tuple[str, Column]]:
    def whole_broken(name: str) -> Column:
        return is_missing(name) | parse_whole_number(name).isNull()

    return [
        ("listing_id", whole_broken("listing_id")),
        ("scrape_id", whole_broken("scrape_id")),
        ("host_id", whole_broken("host_id")),
        ("scraped_date", is_missing("scraped_date") | parse_iso_date("scraped_date").isNull()),
        ("price", ~is_missing("price") & parse_decimal("price").isNull()),
    ]


def validate_listing_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (rejections, valid rows).

    A rejection row names the broken rule with the row's raw listing id,
    scrape date and file; a row breaking two rules gives two rejections.  The
    rules are evaluated once into an array, then exploded; no row is cast
    silently past a broken rule.
    """
    rules = _validation_rules()
    broken = F.filter(
        F.array(*[F.when(test, F.lit(name)) for name, test in rules]), lambda x: x.isNotNull()
    )
    flagged = raw.withColumn("_broken", broken)
    rejected = flagged.select(
        F.explode("_broken").alias("rule"), "listing_id", "scraped_date", "source_file"
    )
    valid = flagged.where(F.size("_broken") == 0).drop("_broken")
    return rejected, valid


__all__ = [
    "FACT_COLUMNS",
    "RAW_LISTING_COLUMNS",
    "approx_listing_column_medians",
    "distinct_listing_scrapes",
    "gold_fact_listing",
    "late_scrape_rows",
    "listing_column_medians",
    "parse_host_since_dates",
    "silver_fact_listing",
    "title_case_place_names",
    "typed_listing",
    "validate_listing_rows",
]
