"""Text-to-type cleansing expressions.

Every raw listing and lookup cell arrives as text.  These helpers turn a text
column into a typed column with built-in Spark expressions only, so they stay
inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "no value" once trimmed, besides NULL and the empty string.
MISSING_TOKENS = ("NaN", "NA", "N/A", "null")

# A missing cell: blanks around nothing or one of these texts.
MISSING_PATTERN = rf"^ *+({'|'.join(MISSING_TOKENS)})? *+\z"
# A whole number, optionally written with a trailing ".0", ".00", ..., with
# optional surrounding blanks; group 1 is the signed integer part.
WHOLE_NUMBER_EXTRACT = r"^ *([+-]?[0-9]+)(?:\.0+)? *\z"
# A plain decimal number: digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Exactly YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Day/month/year with one- or two-digit day and month and a four-digit year.
DAY_FIRST_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# One character that is neither a letter nor a digit (captured).
NON_ALNUM_PATTERN = r"([^\p{L}\p{N}])"
# Nothing but unaccented letters, digits and blanks.
PLAIN_WORDS_PATTERN = r"^[A-Za-z0-9 ]*+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_missing(col: Column | str) -> Column:
    """True when a raw cell is NULL, blank, or one of MISSING_TOKENS after trimming."""
    return F.coalesce(_c(col).rlike(MISSING_PATTERN), F.lit(True))


def present(col: Column | str) -> Column:
    """The raw text, or NULL when the cell is missing."""
    c = _c(col)
    return F.when(~is_missing(c), c)


def parse_whole_number(col: Column | str, data_type: str = "bigint") -> Column:
    """Whole number text ('12', ' 12.0 ') to an integral type; anything else is NULL.

    One anchored regular expression both validates the text and extracts the
    digits; text that does not match extracts as '' and casts to NULL.  Only
    digits are cast, as a failing cast costs many times a working one.
    """
    digits = F.regexp_extract(_c(col), WHOLE_NUMBER_EXTRACT, 1)
    return F.nullif(digits, F.lit("")).try_cast(data_type)


def parse_decimal(col: Column | str) -> Column:
    """Decimal number text to a double; missing or malformed text is NULL."""
    c = F.trim(_c(col))
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_iso_date(col: Column | str) -> Column:
    """A real calendar date written exactly as YYYY-MM-DD, else NULL."""
    c = _c(col)
    # The pattern fixes the shape, so the plain (fast) cast only has to reject
    # impossible days such as 2020-02-30.
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def parse_day_first_date(col: Column | str) -> Column:
    """A real date written d/M/yyyy with one- or two-digit day and month, else NULL."""
    c = _c(col)
    return F.when(c.rlike(DAY_FIRST_DATE_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def parse_flag(col: Column | str) -> Column:
    """Exactly 't' is true and exactly 'f' is false; every other text is NULL."""
    c = _c(col)
    return F.when(c == "t", F.lit(True)).when(c == "f", F.lit(False))


def title_case(col: Column | str) -> Column:
    """Upper-case each letter that starts the text or follows a non-alphanumeric
    character and lower-case every other letter; other characters are kept.

    Spark's ``initcap`` starts words only after a blank ('Ku-ring-gai'), so a
    blank is first inserted after every non-alphanumeric character, ``initcap``
    is applied, and exactly those inserted blanks are removed again.  All three
    steps are code-generated string expressions.  Most names have blanks between
    plain words, for which ``initcap`` alone gives the same in half the time.
    """
    c = _c(col)
    spaced = F.regexp_replace(F.lower(c), NON_ALNUM_PATTERN, "$1 ")
    titled = F.regexp_replace(F.initcap(spaced), NON_ALNUM_PATTERN + " ", "$1")
    return F.when(c.rlike(PLAIN_WORDS_PATTERN), F.initcap(c)).otherwise(titled)


def label_or_default(col: Column | str, default: str = "Unknown") -> Column:
    """Raw label text, or the default when the cell is missing."""
    c = _c(col)
    return F.when(is_missing(c), F.lit(default)).otherwise(c)


def title_label(col: Column | str, default: str = "Unknown") -> Column:
    """Title-cased place name, or the default when the cell is missing."""
    c = _c(col)
    return F.when(is_missing(c), F.lit(default)).otherwise(title_case(c))


def md5_or_null(col: Column | str) -> Column:
    """Lower-case hex MD5 of the raw text; NULL stays NULL."""
    return F.md5(_c(col))
