"""Column expressions used by the cleansing and reporting steps."""

from lodgeflow.functions.clean import (
    MISSING_TOKENS,
    is_missing,
    label_or_default,
    md5_or_null,
    parse_day_first_date,
    parse_decimal,
    parse_flag,
    parse_iso_date,
    parse_whole_number,
    present,
    title_case,
    title_label,
)
from lodgeflow.functions.dates import file_month, month_label, month_start
from lodgeflow.functions.numeric import pct_change, safe_ratio

__all__ = [
    "MISSING_TOKENS",
    "file_month",
    "is_missing",
    "label_or_default",
    "md5_or_null",
    "month_label",
    "month_start",
    "parse_day_first_date",
    "parse_decimal",
    "parse_flag",
    "parse_iso_date",
    "parse_whole_number",
    "pct_change",
    "present",
    "safe_ratio",
    "title_case",
    "title_label",
]
