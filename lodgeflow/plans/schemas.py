"""Declared schemas of the raw inputs and names of the listing measures.

Raw files are never schema-inferred: every raw column is declared as text.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 columns of a monthly listing file, in file order (lower-cased headers).
RAW_LISTING_COLUMNS = (
    "listing_id",
    "scrape_id",
    "scraped_date",
    "host_id",
    "host_name",
    "host_since",
    "host_is_superhost",
    "host_neighbourhood",
    "listing_neighbourhood",
    "property_type",
    "room_type",
    "accommodates",
    "price",
    "has_availability",
    "availability_30",
    "number_of_reviews",
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_value",
)

REVIEW_SCORES = (
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_value",
)

# The nine measures whose missing values the fact fills with whole-input medians.
FACT_MEASURES = ("price", "availability_30", "number_of_reviews") + REVIEW_SCORES

LGA_CODE_COLUMNS = ("lga_code", "lga_name")
LGA_SUBURB_COLUMNS = ("lga_name", "suburb_name")

# Census G01: 36 topics, each counted for males, females and persons.
CENSUS_G01_TOPICS = (
    ("tot_p", "total_persons"),
    ("age_0_4_yr", "age_0_to_4"),
    ("age_5_14_yr", "age_5_to_14"),
    ("age_15_19_yr", "age_15_to_19"),
    ("age_20_24_yr", "age_20_to_24"),
    ("age_25_34_yr", "age_25_to_34"),
    ("age_35_44_yr", "age_35_to_44"),
    ("age_45_54_yr", "age_45_to_54"),
    ("age_55_64_yr", "age_55_to_64"),
    ("age_65_74_yr", "age_65_to_74"),
    ("age_75_84_yr", "age_75_to_84"),
    ("age_85ov", "age_85_and_over"),
    ("counted_census_night_home", "counted_census_night_home"),
    ("count_census_nt_ewhere_aust", "count_census_night_elsewhere_australia"),
    ("indigenous_psns_aboriginal", "indigenous_persons_aboriginal"),
    ("indig_psns_torres_strait_is", "indigenous_persons_torres_strait_islander"),
    ("indig_bth_abor_torres_st_is", "indigenous_both_aboriginal_and_torres_strait_islander"),
    ("indigenous_p_tot", "indigenous_persons_total"),
    ("birthplace_australia", "birthplace_australia"),
    ("birthplace_elsewhere", "birthplace_elsewhere"),
    ("lang_spoken_home_eng_only", "lang_spoken_home_english_only"),
    ("lang_spoken_home_oth_lang", "lang_spoken_home_other_language"),
    ("australian_citizen", "australian_citizen"),
    ("age_psns_att_educ_inst_0_4", "age_persons_attending_education_institution_0_4"),
    ("age_psns_att_educ_inst_5_14", "age_persons_attending_education_institution_5_14"),
    ("age_psns_att_edu_inst_15_19", "age_persons_attending_education_institution_15_19"),
    ("age_psns_att_edu_inst_20_24", "age_persons_attending_education_institution_20_24"),
    ("age_psns_att_edu_inst_25_ov", "age_persons_attending_education_institution_25_and_over"),
    ("high_yr_schl_comp_yr_12_eq", "high_year_school_completed_year_12"),
    ("high_yr_schl_comp_yr_11_eq", "high_year_school_completed_year_11"),
    ("high_yr_schl_comp_yr_10_eq", "high_year_school_completed_year_10"),
    ("high_yr_schl_comp_yr_9_eq", "high_year_school_completed_year_9"),
    ("high_yr_schl_comp_yr_8_belw", "high_year_school_completed_year_8_and_below"),
    ("high_yr_schl_comp_d_n_g_sch", "high_year_school_completed_did_not_go"),
    ("count_psns_occ_priv_dwgs", "count_persons_occupied_private_dwellings"),
    ("count_persons_other_dwgs", "count_persons_other_dwellings"),
)
# Suffixes of the three counts per topic, and the clean suffix each becomes.
CENSUS_G01_SEXES = (("_m", "_male"), ("_f", "_female"), ("_p", "_total"))

# Census G02 measures: raw name, clean name and how a missing value is filled.
CENSUS_G02_MEASURES = (
    ("median_age_persons", "median_age_persons", "median"),
    ("median_mortgage_repay_monthly", "median_mortgage_repay_monthly", "median"),
    ("median_tot_prsnl_inc_weekly", "median_total_personal_income_weekly", "median"),
    ("median_rent_weekly", "median_rent_weekly", "median"),
    ("median_tot_fam_inc_weekly", "median_total_family_income_weekly", "median"),
    ("average_num_psns_per_bedroom", "average_number_of_persons_per_bedroom", "mean"),
    ("median_tot_hhd_inc_weekly", "median_total_household_income_weekly", "median"),
    ("average_household_size", "average_household_size", "mean"),
)


def census_g01_raw_columns() -> tuple[str, ...]:
    """The 109 raw census G01 columns: the key, then topic x sex."""
    return ("lga_code_2016",) + tuple(
        raw + sex for raw, _ in CENSUS_G01_TOPICS for sex, _ in CENSUS_G01_SEXES
    )


def census_g02_raw_columns() -> tuple[str, ...]:
    return ("lga_code_2016",) + tuple(raw for raw, _, _ in CENSUS_G02_MEASURES)


def text_schema(columns) -> T.StructType:
    """All-text schema for a headed CSV file with these columns."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


RAW_LISTING_SCHEMA = text_schema(RAW_LISTING_COLUMNS)
