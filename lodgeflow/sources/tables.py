"""Reading the warehouse's input tables from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Input tables: raw listing rows, then the four lookups.
LISTING_TABLE = "listing_scrapes"
LGA_CODES_TABLE = "lga_codes"
LGA_SUBURBS_TABLE = "lga_suburbs"
CENSUS_G01_TABLE = "census_g01"
CENSUS_G02_TABLE = "census_g02"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
