"""Month keys and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landed listing files are named MM_YYYY.csv.
SOURCE_FILE_PATTERN = r"^([0-9]{2})_([0-9]{4})\.csv$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(col: Column | str) -> Column:
    """First day of the date's month; NULL stays NULL."""
    return F.trunc(_c(col), "month")


def month_label(col: Column | str) -> Column:
    """'MM-yyyy' label of a date, as the marts print months."""
    return F.date_format(_c(col), "MM-yyyy")


def file_month(source_file: Column | str) -> Column:
    """First day of the month named by a landed file name 'MM_YYYY.csv'."""
    c = _c(source_file)
    mm = F.regexp_extract(c, SOURCE_FILE_PATTERN, 1)
    yyyy = F.regexp_extract(c, SOURCE_FILE_PATTERN, 2)
    return F.try_to_date(F.concat_ws("-", yyyy, mm, F.lit("01")), "yyyy-MM-dd")
