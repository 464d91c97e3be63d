"""Runnable jobs: each takes a session and the folder of input tables and
returns the job's result as a DataFrame.

These are the entry points a scheduler calls.  Every job reads the whole
input tables.  Jobs that publish a table write it under the session's shared
folder (``spark.checkpoint.dir``, else the SQL warehouse folder) and return
what they read back.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow import warehouse as wh
from lodgeflow.functions import month_start
from lodgeflow.operators import history as scd
from lodgeflow.operators.audit import audit_keys
from lodgeflow.operators.audit import landing_file_summary as file_summary
from lodgeflow.plans import analyses as an
from lodgeflow.plans import as_written as aw
from lodgeflow.plans import history as hist
from lodgeflow.plans import listing as lst
from lodgeflow.plans import lookups as lk
from lodgeflow.plans import market as mk
from lodgeflow.plans import marts as mt
from lodgeflow.plans import reports as rp
from lodgeflow.plans.schemas import REVIEW_SCORES
from lodgeflow.sources import catalog as ct
from lodgeflow.sources.storage import new_run_dir, write_and_reread
from lodgeflow.sources.tables import (
    CENSUS_G01_TABLE,
    CENSUS_G02_TABLE,
    LGA_CODES_TABLE,
    LGA_SUBURBS_TABLE,
    LISTING_TABLE,
    read_table,
)


# ---------------------------------------------------------------- shared inputs
def raw_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LISTING_TABLE)


def typed(spark: SparkSession, tables_dir: str, with_hashes: bool = False) -> DataFrame:
    return lst.typed_listing(raw_listing(spark, tables_dir), with_hashes=with_hashes)


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lst.silver_fact_listing(typed(spark, tables_dir))


def host_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.host_snapshot(typed(spark, tables_dir, with_hashes=True))


def property_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.property_snapshot(typed(spark, tables_dir, with_hashes=True))


def codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.silver_lga_code(read_table(spark, tables_dir, LGA_CODES_TABLE))


def suburbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.silver_lga_suburb(read_table(spark, tables_dir, LGA_SUBURBS_TABLE))


def dim_suburb(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.gold_dim_suburb(suburbs(spark, tables_dir), codes(spark, tables_dir))


def census_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.silver_census_counts(read_table(spark, tables_dir, CENSUS_G01_TABLE))


def census_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.silver_census_medians(read_table(spark, tables_dir, CENSUS_G02_TABLE))


def _kept(df: DataFrame, name: str) -> DataFrame:
    """The rows written and read back: typed once however often they are used,
    and a join against them can split a hot key, which it can't while one side
    is still being aggregated."""
    return write_and_reread(df, new_run_dir(df.sparkSession, name))


def _kept_typed(raw: DataFrame) -> DataFrame:
    """Typed rows for facts and histories, written and read back without hashes that the labels give."""
    return _kept(hist.without_known_hashes(lst.typed_listing(raw, with_hashes=True)), "typed_listing")


def _kept_hosts(t: DataFrame) -> DataFrame:
    """Each day's host versions with only the attributes that facts take, written and read back."""
    return _kept(hist.host_versions(t).select("host_id", "scraped_date", *mt.HOST_FACT_ATTRIBUTES), "host_versions")


def _kept_properties(t: DataFrame) -> DataFrame:
    """Each day's property versions with only the attributes that facts take, written and read back."""
    return _kept(hist.property_versions(t).select("listing_id", "scraped_date", *mt.PROPERTY_FACT_ATTRIBUTES), "property_versions")


def rows_for_marts(
    spark: SparkSession, tables_dir: str, with_host: bool = True, measures: Sequence[str] = mt.KPI_MEASURES
) -> DataFrame:
    """Dated fact rows with point-in-time property (and host) attributes.

    Fact and histories come from the same typed rows, so the version valid on
    a row's date is that date's own.  Only columns that the rows or the choice
    of versions need are typed, and hashes only where the label says 'Unknown':
    elsewhere equal labels have equal hashes, which then decide nothing.
    """
    t = hist.without_known_hashes(typed(spark, tables_dir, with_hashes=True))
    attributes = mt.PROPERTY_FACT_ATTRIBUTES
    rows = mt.with_day_version(t, "listing_id", hist.PROPERTY_ATTRIBUTES)
    if with_host:
        attributes += mt.HOST_FACT_ATTRIBUTES
        rows = mt.with_day_version(rows, "host_id", hist.HOST_ATTRIBUTES)
    fact = lst.silver_fact_listing(rows, measures, attributes)
    return fact.where(F.col("scraped_date").isNotNull()).withColumn("month", month_start("scraped_date"))


def host_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.mart_host_neighbourhood(rows_for_marts(spark, tables_dir), dim_suburb(spark, tables_dir))


def _publish_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


# ---------------------------------------------------------------- listing models
def typed_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw listing row typed and cleaned."""
    return typed(spark, tables_dir)


def listing_column_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact medians of the nine listing measures (the fill values)."""
    return lst.listing_column_medians(typed(spark, tables_dir))


def approx_listing_column_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate medians of the nine listing measures."""
    return lst.approx_listing_column_medians(typed(spark, tables_dir))


def silver_fact_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing fact with median-filled measures."""
    return fact(spark, tables_dir)


def gold_fact_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact with its month, written partitioned by month and read back."""
    path = new_run_dir(spark, "gold_fact_listing")
    gold = lst.gold_fact_listing(fact(spark, tables_dir))
    out = write_and_reread(gold.hint("rebalance", "month"), path, partition_by=["month"])
    return out.select(*gold.columns)


def distinct_listing_scrapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each distinct landed line."""
    return lst.distinct_listing_scrapes(raw_listing(spark, tables_dir))


def late_scrape_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered in another month's file than their scrape month."""
    return lst.late_scrape_rows(raw_listing(spark, tables_dir))


def title_case_place_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw place name with its title-case form."""
    return lst.title_case_place_names(
        raw_listing(spark, tables_dir),
        read_table(spark, tables_dir, LGA_CODES_TABLE),
        read_table(spark, tables_dir, LGA_SUBURBS_TABLE),
    )


def parse_host_since_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct host-since text with its day-first date."""
    return lst.parse_host_since_dates(raw_listing(spark, tables_dir))


def validate_listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw rows with the rule each breaks, written to a quarantine
    table; valid rows are written on for the warehouse."""
    rejected, valid = lst.validate_listing_rows(raw_listing(spark, tables_dir))
    root = new_run_dir(spark, "validate_listing_rows")
    valid.write.mode("overwrite").parquet(os.path.join(root, "accepted"))
    return write_and_reread(rejected, os.path.join(root, "quarantine"))


# ---------------------------------------------------------------- lookups and census
def silver_lga_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codes(spark, tables_dir)


def silver_lga_suburb(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suburbs(spark, tables_dir)


def gold_dim_suburb(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_suburb(spark, tables_dir)


def silver_census_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census_counts(spark, tables_dir)


def silver_census_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census_medians(spark, tables_dir)


def census_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.census_fill_values(read_table(spark, tables_dir, CENSUS_G02_TABLE))


def lga_census_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.lga_census_profile(
        codes(spark, tables_dir), census_counts(spark, tables_dir), census_medians(spark, tables_dir)
    )


def census_lga_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.census_lga_coverage(
        read_table(spark, tables_dir, LGA_CODES_TABLE),
        read_table(spark, tables_dir, CENSUS_G01_TABLE),
        read_table(spark, tables_dir, CENSUS_G02_TABLE),
    )


def suburb_lga_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.suburb_lga_conflicts(suburbs(spark, tables_dir))


def neighbourhood_mapping_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.neighbourhood_mapping_gaps(typed(spark, tables_dir), suburbs(spark, tables_dir), codes(spark, tables_dir))


def host_neighbourhood_lga(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.host_neighbourhood_lga(typed(spark, tables_dir), dim_suburb(spark, tables_dir))


# ---------------------------------------------------------------- history
def host_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host history, written and checked: one open version per host, no overlaps."""
    out = write_and_reread(host_history(spark, tables_dir), new_run_dir(spark, "host_snapshot"))
    scd.assert_history_valid(out, hist.HOST_KEY)
    return out


def property_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property history, written and checked."""
    out = write_and_reread(property_history(spark, tables_dir), new_run_dir(spark, "property_snapshot"))
    scd.assert_history_valid(out, hist.PROPERTY_KEY)
    return out


def neighbourhood_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbourhood history, written."""
    return write_and_reread(
        hist.neighbourhood_snapshot(typed(spark, tables_dir)), new_run_dir(spark, "neighbourhood_snapshot")
    )


def snapshot_merge_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """December 2020 merged into the history of earlier files, written as a new version."""
    merged = hist.snapshot_merge_month(typed(spark, tables_dir, with_hashes=True), "2020-12-01")
    return write_and_reread(merged, os.path.join(new_run_dir(spark, "snapshot_merge_month"), "version=1"))


def snapshot_validity_grace_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.validity_with_grace(host_history(spark, tables_dir))


def host_history_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.host_history_current(host_history(spark, tables_dir))


def property_history_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.property_history_as_of(property_history(spark, tables_dir), "2021-01-01")


def superhost_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.superhost_changes(host_history(spark, tables_dir))


def host_neighbourhood_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.host_neighbourhood_moves(host_history(spark, tables_dir))


def property_attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.property_attribute_changes(property_history(spark, tables_dir))


def late_month_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host history after applying files in landing order with late-row rebuilds."""
    raw = read_table(spark, tables_dir, LISTING_TABLE)
    return wh.late_month_rebuild(spark, raw, new_run_dir(spark, "late_month_rebuild"))


def backfill_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-by-month build, May 2020 to April 2021, ending in the host history."""
    lookups = {
        "lga_codes": read_table(spark, tables_dir, LGA_CODES_TABLE),
        "lga_suburbs": read_table(spark, tables_dir, LGA_SUBURBS_TABLE),
    }
    return wh.backfill_months(
        spark, read_table(spark, tables_dir, LISTING_TABLE), lookups, new_run_dir(spark, "backfill_months")
    )


def close_departed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host and property versions after those of hosts and listings no longer scraped were ended."""
    raw = raw_listing(spark, tables_dir)
    tables = wh.ListingTables(spark, new_run_dir(spark, "close_departed_history"))
    tables.deliver(0, wh.file_order(raw), raw)
    tables.close_departed(1)
    host, prop = (
        history.select(F.lit(name).alias("history"), F.col(key).alias("entity_id"), "valid_from", "valid_to")
        for name, key, history in (("host", "host_id", tables.host_history()), ("property", "listing_id", tables.property_history()))
    )
    return host.union(prop)


def host_snapshot_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aw.host_snapshot_as_written(raw_listing(spark, tables_dir))


def property_snapshot_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aw.property_snapshot_as_written(raw_listing(spark, tables_dir))


# ---------------------------------------------------------------- point-in-time joins
# The fact and the histories below come from the same typed rows, so each dated
# fact row's own (key, scrape date) starts the version valid on that date and
# the point-in-time join is an equi-join on (key, scrape date); see
# marts.mart_rows_same_day.  marts.with_host / with_property join any history.
def point_in_time_host_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact row with the host attributes valid on its scrape date."""
    t = _kept_typed(raw_listing(spark, tables_dir))
    return mt.same_day_host(lst.silver_fact_listing(t), _kept_hosts(t))


def point_in_time_property_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact row with the property attributes valid on its scrape date."""
    t = _kept_typed(raw_listing(spark, tables_dir))
    return mt.same_day_property(lst.silver_fact_listing(t), _kept_properties(t))


def listing_fact_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide fact with point-in-time attributes, area code and month, written by month."""
    t = _kept_typed(raw_listing(spark, tables_dir))
    wide = mt.same_day_property(lst.silver_fact_listing(t), _kept_properties(t))
    wide = mt.same_day_host(wide, _kept_hosts(t))
    wide = mt.with_area_code(wide, codes(spark, tables_dir))
    # A month's rows gather in few tasks, so each month gets few files.
    out = write_and_reread(wide.hint("rebalance", "month"), new_run_dir(spark, "listing_fact_enriched"), partition_by=["month"])
    return out.select(*wide.columns)


# ---------------------------------------------------------------- marts
def mart_listing_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly KPIs per listing neighbourhood, published as a view."""
    return _publish_view(mt.mart_listing_neighbourhood(rows_for_marts(spark, tables_dir)), "mart_listing_neighbourhood")


def mart_property_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly KPIs per property type, room type and capacity, published as a view."""
    return _publish_view(mt.mart_property_type(rows_for_marts(spark, tables_dir)), "mart_property_type")


def mart_host_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly hosts and revenue by the host's area, published as a view."""
    return _publish_view(host_mart(spark, tables_dir), "mart_host_neighbourhood")


def approx_mart_listing_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.mart_listing_neighbourhood(rows_for_marts(spark, tables_dir), median="approx")


def mart_listing_neighbourhood_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aw.mart_listing_neighbourhood_as_written(fact(spark, tables_dir), raw_listing(spark, tables_dir))


def mart_property_type_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aw.mart_property_type_as_written(fact(spark, tables_dir), raw_listing(spark, tables_dir))


def mart_host_neighbourhood_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aw.mart_host_neighbourhood_as_written(
        fact(spark, tables_dir), raw_listing(spark, tables_dir), dim_suburb(spark, tables_dir)
    )


def fanout_join_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = typed(spark, tables_dir, with_hashes=True)
    return an.fanout_join_size(lst.silver_fact_listing(t), t)


# ---------------------------------------------------------------- analyses
def lga_revenue_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.lga_revenue_totals(host_mart(spark, tables_dir), codes(spark, tables_dir))


def lga_extremes_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.lga_extremes_demographics(
        host_mart(spark, tables_dir), codes(spark, tables_dir),
        census_counts(spark, tables_dir), census_medians(spark, tables_dir),
    )


def revenue_age_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.revenue_age_correlation(host_mart(spark, tables_dir), codes(spark, tables_dir), census_medians(spark, tables_dir))


def best_property_configurations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.best_property_configurations(mt.mart_property_type(rows_for_marts(spark, tables_dir)))


def multi_listing_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = typed(spark, tables_dir, with_hashes=True)
    return an.multi_listing_hosts(lst.silver_fact_listing(t), hist.property_snapshot(t), dim_suburb(spark, tables_dir))


def revenue_vs_mortgage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.revenue_vs_mortgage(host_mart(spark, tables_dir), codes(spark, tables_dir), census_medians(spark, tables_dir))


# ---------------------------------------------------------------- reports
def city_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.city_month_summary(rows_for_marts(spark, tables_dir, with_host=False))


def host_portfolio_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.host_portfolio_by_month(rows_for_marts(spark, tables_dir, with_host=False))


def listing_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.listing_lifecycle(typed(spark, tables_dir))


def listing_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.listing_price_changes(fact(spark, tables_dir))


def top_neighbourhoods_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.top_neighbourhoods_by_month(rows_for_marts(spark, tables_dir, with_host=False))


def review_scores_by_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.review_scores_by_neighbourhood(rows_for_marts(spark, tables_dir, with_host=False, measures=REVIEW_SCORES))


def occupancy_rate_by_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.occupancy_rate_by_neighbourhood(rows_for_marts(spark, tables_dir, with_host=False))


def commercial_host_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue shares of multi-listing, commercial and largest hosts."""
    return rp.commercial_host_share(rows_for_marts(spark, tables_dir, with_host=False))


def listing_churn_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly new, returning and departed listings."""
    return rp.listing_churn_by_month(typed(spark, tables_dir))


def host_revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of each area's monthly revenue that its largest hosts earn."""
    by_host = mk.revenue_by_host(rows_for_marts(spark, tables_dir, with_host=False))
    return mk.host_revenue_concentration(_kept(by_host, "revenue_by_host"))


def matched_listing_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chained price index per area over listings present in consecutive months."""
    t = _kept_typed(raw_listing(spark, tables_dir))
    changes = rp.listing_price_changes(lst.silver_fact_listing(t))
    return mk.matched_listing_price_index(changes, hist.property_versions(t))


def superhost_price_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median active price of superhosts against that of other hosts, per area and month."""
    return mk.superhost_price_premium(_kept(mk.active_prices(rows_for_marts(spark, tables_dir)), "active_prices"))


def housing_pressure_by_lga(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entire homes let per resident and their revenue against the long-term rent."""
    return mk.housing_pressure_by_lga(
        rows_for_marts(spark, tables_dir, with_host=False), lga_census_profile(spark, tables_dir)
    )


def hosts_over_month_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different hosts and listings per area over 3, 6 and 12 months, from stored monthly summaries."""
    presence = mk.monthly_presence(rows_for_marts(spark, tables_dir, with_host=False))
    return mk.hosts_over_month_spans(_kept(presence, "monthly_presence"))


def audit_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls and repeats in the keys the warehouse declares unique."""
    return audit_keys([
        ("listing_scrapes", "listing_id", raw_listing(spark, tables_dir)),
        ("lga_codes", "lga_code", read_table(spark, tables_dir, LGA_CODES_TABLE)),
        ("lga_suburbs", "suburb_name", read_table(spark, tables_dir, LGA_SUBURBS_TABLE)),
        ("census_g01", "lga_code_2016", read_table(spark, tables_dir, CENSUS_G01_TABLE)),
        ("census_g02", "lga_code_2016", read_table(spark, tables_dir, CENSUS_G02_TABLE)),
    ])


def landing_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: arrival, size, repeats and rows dated outside its month."""
    return file_summary(raw_listing(spark, tables_dir))


# ---------------------------------------------------------------- named tables
def listing_star(typed_rows: DataFrame) -> dict[str, DataFrame]:
    """The gold tables made from listing rows: the fact and its two histories."""
    return {
        "g_fact_listing": lst.gold_fact_listing(lst.silver_fact_listing(typed_rows)),
        "g_dim_host": hist.host_snapshot(typed_rows),
        "g_dim_property": hist.property_snapshot(typed_rows),
    }


def publish_mart_sources(raw: DataFrame, suburb_dimension: DataFrame, database: str = "gold") -> None:
    """Publish, from these raw listing rows, the gold tables that the mart views read."""
    t = _kept_typed(raw)
    for name, rows in (listing_star(t) | {"g_dim_suburb": suburb_dimension}).items():
        ct.materialize_table(rows, database, name)


def publish_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the raw tables as ``bronze`` and the star schema as ``gold`` tables.

    Each can then be read by its name.  Publishing again replaces every table.
    Returns one row per table with the rows found under its name.
    """
    ct.create_raw_tables(spark, "bronze")
    t = _kept_typed(raw_listing(spark, tables_dir))
    published = {
        ("bronze", "listing"): read_table(spark, tables_dir, LISTING_TABLE),
        ("bronze", "census_g01_nsw_lga"): read_table(spark, tables_dir, CENSUS_G01_TABLE),
        ("bronze", "census_g02_nsw_lga"): read_table(spark, tables_dir, CENSUS_G02_TABLE),
        ("bronze", "nsw_lga_code"): read_table(spark, tables_dir, LGA_CODES_TABLE),
        ("bronze", "nsw_lga_suburb"): read_table(spark, tables_dir, LGA_SUBURBS_TABLE),
        **{("gold", name): rows for name, rows in listing_star(t).items()},
        ("gold", "g_dim_lga"): codes(spark, tables_dir),
        ("gold", "g_dim_suburb"): dim_suburb(spark, tables_dir),
        ("gold", "g_census_g01"): census_counts(spark, tables_dir),
        ("gold", "g_census_g02"): census_medians(spark, tables_dir),
    }
    for (schema, name), rows in published.items():
        ct.materialize_table(rows, schema, name)
    counts = [(schema, name, spark.table(f"{schema}.{name}").count()) for schema, name in published]
    return spark.createDataFrame(counts, "schema_name string, table_name string, row_count bigint")
