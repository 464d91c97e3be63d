"""Data audits: declared keys and landed files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions import file_month, month_start, parse_iso_date


def audit_key(df: DataFrame, table_name: str, key_column: str) -> DataFrame:
    """One row: NULL keys, key values used more than once and the rows carrying them.

    Values are counted per key first (a partial aggregate), so a hot value is
    combined before the shuffle.
    """
    per_value = df.groupBy(F.col(key_column).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    return per_value.agg(
        F.coalesce(F.sum(F.when(F.col("__k").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count(F.when(F.col("__k").isNotNull() & (F.col("__n") > 1), F.lit(1))).alias("repeated_values"),
        F.coalesce(F.sum(F.when(F.col("__k").isNotNull() & (F.col("__n") > 1), F.col("__n"))), F.lit(0))
        .cast("bigint").alias("rows_with_repeats"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(key_column).alias("key_column"), "*")


def audit_keys(keys: Iterable[tuple[str, str, DataFrame]]) -> DataFrame:
    """Audit several (table name, key column, table) triples into one report."""
    reports = [audit_key(df, t, k) for t, k, df in keys]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def landing_file_summary(raw: DataFrame) -> DataFrame:
    """Per landed file: landing time, month, rows, distinct and repeated rows,
    listings, rows dated in another month or with no valid date, date range,
    and its arrival rank."""
    fm, scraped, lines = file_month("source_file"), F.col("scraped"), F.col("lines")
    # Equal lines have equal digests, which are a fraction of their size.  A timestamp's text keeps all its digits.
    text = F.to_json(F.array(*[F.col(c).cast("string") for c in raw.columns]))
    distinct = raw.select(
        "source_file", "listing_id", "landed_at", parse_iso_date("scraped_date").alias("scraped"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    ).groupBy("source_file", "listing_id", "landed_at", "scraped", "digest").agg(F.count(F.lit(1)).alias("lines"))
    per_file = distinct.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.sum("lines").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("listing_id").alias("listing_count"),
        F.sum(F.when(scraped.isNotNull() & ~month_start(scraped).eqNullSafe(fm), lines).otherwise(0)).alias("off_month_rows"),
        F.sum(F.when(scraped.isNull(), lines).otherwise(0)).alias("bad_date_rows"),
        F.min(scraped).alias("min_scraped_date"),
        F.max(scraped).alias("max_scraped_date"),
    ).withColumn("file_month", fm)
    # One row per landed file: the ranking window is bounded by the number of files.
    w = Window.orderBy(F.col("landed_at"), F.col("file_month"), F.col("source_file"))
    return per_file.select(
        "source_file", "landed_at", "file_month", "row_count", "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
        "listing_count", "off_month_rows", "bad_date_rows", "min_scraped_date", "max_scraped_date",
        F.row_number().over(w).cast("int").alias("arrival_rank"),
    )
