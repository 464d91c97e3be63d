"""Area lookups and census models.

The lookups are small and of fixed size (one row per area or suburb), so
joins against them broadcast after a bounded size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions import is_missing, parse_decimal, parse_whole_number, title_label
from lodgeflow.operators.joins import lookup_join
from lodgeflow.operators.stats import fill_missing, fill_statistics, statistics_row
from lodgeflow.plans.schemas import CENSUS_G01_SEXES, CENSUS_G01_TOPICS, CENSUS_G02_MEASURES

# Host neighbourhood values that name no suburb but are kept as their own area.
PASSTHROUGH_AREAS = ("Unknown", "Overseas")


def silver_lga_code(raw: DataFrame) -> DataFrame:
    """Integer area codes (0 when missing) and title-cased names ('unknown' when missing)."""
    code = F.coalesce(parse_whole_number("lga_code", "int"), F.lit(0))
    return raw.select(code.alias("lga_code"), title_label("lga_name", "unknown").alias("lga_name"))


def silver_lga_suburb(raw: DataFrame) -> DataFrame:
    """Both names title-cased, 'Unknown' when missing; repeated pairs kept."""
    return raw.select(
        title_label("lga_name").alias("lga_name"), title_label("suburb_name").alias("suburb_name")
    )


def gold_dim_suburb(suburbs: DataFrame, codes: DataFrame) -> DataFrame:
    """Each suburb row with its area name and the code of the area of that name."""
    dim = codes.select("lga_name", "lga_code")
    return lookup_join(suburbs, dim, "lga_name").select("suburb_name", "lga_name", "lga_code")


def census_key(code_col) -> F.Column:
    """Census area key: 'LGA' followed by the area code as text."""
    return F.concat(F.lit("LGA"), code_col.cast("string"))


def silver_census_counts(raw: DataFrame) -> DataFrame:
    """The 108 census counts as integers (missing is 0) under long names."""
    cols = [
        F.when(is_missing("lga_code_2016"), F.lit("Unknown"))
        .otherwise(F.col("lga_code_2016"))
        .alias("lga_code_2016")
    ]
    for raw_stem, clean_stem in CENSUS_G01_TOPICS:
        for raw_sex, clean_sex in CENSUS_G01_SEXES:
            # The indigenous persons total already ends in "_total".
            name = clean_stem if clean_stem.endswith("_total") and raw_sex == "_p" else clean_stem + clean_sex
            cols.append(F.coalesce(parse_whole_number(raw_stem + raw_sex, "int"), F.lit(0)).alias(name))
    return raw.select(*cols)


def _census_measures(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("lga_code_2016"),
        *[parse_decimal(name).alias(name) for name, _, _ in CENSUS_G02_MEASURES],
    )


def census_fill_values(raw: DataFrame) -> DataFrame:
    """One row: exact medians of six measures and means of the two averages."""
    parsed = _census_measures(raw)
    medians = [n for n, _, how in CENSUS_G02_MEASURES if how == "median"]
    means = [n for n, _, how in CENSUS_G02_MEASURES if how == "mean"]
    return fill_statistics(parsed, medians, means)


def silver_census_medians(raw: DataFrame) -> DataFrame:
    """Census medians parsed, gaps filled from the whole-table fill values, long names."""
    parsed = _census_measures(raw)
    values = statistics_row(census_fill_values(raw))
    filled = fill_missing(parsed, values)
    return filled.select(
        F.when(is_missing("lga_code_2016"), F.lit("unknown"))
        .otherwise(F.col("lga_code_2016"))
        .alias("lga_code_2016"),
        *[F.col(name).alias(clean) for name, clean, _ in CENSUS_G02_MEASURES],
    )


def lga_census_profile(codes: DataFrame, counts: DataFrame, medians: DataFrame) -> DataFrame:
    """One row per area with its key census figures; NULLs without a census row."""
    g01 = counts.select(
        F.col("lga_code_2016").alias("census_key"),
        "total_persons_total", "age_20_to_24_male", "age_20_to_24_female",
    )
    g02 = medians.select(
        F.col("lga_code_2016").alias("census_key"),
        "median_age_persons", "median_mortgage_repay_monthly", "median_rent_weekly",
        "median_total_household_income_weekly",
    )
    keyed = codes.select("lga_code", "lga_name", census_key(F.col("lga_code")).alias("census_key"))
    out = lookup_join(lookup_join(keyed, g01, "census_key"), g02, "census_key")
    return out.select("lga_code", "lga_name", "census_key", *[c for c in out.columns if c not in
                                                               ("lga_code", "lga_name", "census_key")])


def census_lga_coverage(raw_codes: DataFrame, raw_g01: DataFrame, raw_g02: DataFrame) -> DataFrame:
    """Every census key found in the area codes or either census table, with
    where it occurs."""
    keys = (
        raw_codes.select(
            F.concat(F.lit("LGA"), F.col("lga_code")).alias("census_key"),
            F.col("lga_name"),
            F.lit(True).alias("in_lga_codes"), F.lit(False).alias("in_g01"), F.lit(False).alias("in_g02"),
        )
        .unionByName(raw_g01.select(
            F.col("lga_code_2016").alias("census_key"), F.lit(None).cast("string").alias("lga_name"),
            F.lit(False).alias("in_lga_codes"), F.lit(True).alias("in_g01"), F.lit(False).alias("in_g02"),
        ))
        .unionByName(raw_g02.select(
            F.col("lga_code_2016").alias("census_key"), F.lit(None).cast("string").alias("lga_name"),
            F.lit(False).alias("in_lga_codes"), F.lit(False).alias("in_g01"), F.lit(True).alias("in_g02"),
        ))
    )
    return keys.where(F.col("census_key").isNotNull()).groupBy("census_key").agg(
        F.min("lga_name").alias("lga_name"),
        F.max("in_lga_codes").alias("in_lga_codes"),
        F.max("in_g01").alias("in_g01"),
        F.max("in_g02").alias("in_g02"),
    )


def suburb_lga_conflicts(suburbs: DataFrame) -> DataFrame:
    """Suburbs listed more than once, with their areas and repeated pairs.

    Within one suburb the distinct (area, suburb) pairs are its distinct area
    names, so repeated pairs are rows minus distinct areas.
    """
    grouped = suburbs.groupBy("suburb_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("lga_name").alias("lga_count"),
        F.sort_array(F.collect_set("lga_name")).alias("lga_names"),
    )
    return grouped.where(F.col("row_count") > 1).select(
        "suburb_name", "row_count", "lga_count", "lga_names",
        (F.col("row_count") - F.col("lga_count")).alias("repeated_pairs"),
    )


def neighbourhood_mapping_gaps(typed: DataFrame, suburbs: DataFrame, codes: DataFrame) -> DataFrame:
    """Host neighbourhoods naming no suburb and listing neighbourhoods naming no
    area, with the number of listing rows carrying each.

    Rows are counted per name first (a partial aggregate), so only the
    distinct names meet the broadcast lookups.
    """
    host = (
        typed.groupBy(F.col("host_neighbourhood").alias("name")).agg(F.count(F.lit(1)).alias("row_count"))
        .where(~F.col("name").isin(*PASSTHROUGH_AREAS))
    )
    host = host.join(
        suburbs.select(F.col("suburb_name").alias("name")).distinct(), "name", "left_anti"
    ).select(F.lit("host_neighbourhood").alias("kind"), "name", "row_count")
    listing = (
        typed.groupBy(F.col("listing_neighbourhood").alias("name")).agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("name") != "Unknown")
    )
    listing = listing.join(
        codes.select(F.col("lga_name").alias("name")).distinct(), "name", "left_anti"
    ).select(F.lit("listing_neighbourhood").alias("kind"), "name", "row_count")
    return host.unionByName(listing)


def host_neighbourhood_lga(typed: DataFrame, dim_suburb: DataFrame) -> DataFrame:
    """Map each distinct host neighbourhood to its areas through the suburb lookup.

    'Unknown' and 'Overseas' map to themselves.  A neighbourhood matching
    several suburb rows yields one row per distinct area with the number of
    suburb rows giving it; one matching none yields a NULL area.
    """
    names = typed.select("host_neighbourhood").distinct()
    kept = names.where(F.col("host_neighbourhood").isin(*PASSTHROUGH_AREAS)).select(
        "host_neighbourhood",
        F.col("host_neighbourhood").alias("host_neighbourhood_lga"),
        F.lit(0).cast("bigint").alias("match_rows"),
    )
    pairs = dim_suburb.groupBy(
        F.col("suburb_name").alias("host_neighbourhood"), F.col("lga_name").alias("host_neighbourhood_lga")
    ).agg(F.count(F.lit(1)).alias("match_rows"))
    mapped = names.where(
        F.col("host_neighbourhood").isNotNull() & ~F.col("host_neighbourhood").isin(*PASSTHROUGH_AREAS)
    ).join(pairs, "host_neighbourhood", "left").select(
        "host_neighbourhood",
        "host_neighbourhood_lga",
        F.coalesce(F.col("match_rows"), F.lit(0)).cast("bigint").alias("match_rows"),
    )
    return kept.unionByName(mapped)
