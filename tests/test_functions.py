"""Cleansing expressions on small, deliberately awkward inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodgeflow.functions import (
    file_month,
    is_missing,
    label_or_default,
    month_label,
    parse_day_first_date,
    parse_decimal,
    parse_flag,
    parse_iso_date,
    parse_whole_number,
    pct_change,
    safe_ratio,
    title_case,
)


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_missing_tokens(spark):
    values = [None, "", "  ", "NaN", " NaN ", "NA", "N/A", "null", "nan", "0", "x"]
    assert one_column(spark, values, is_missing) == [True] * 8 + [False] * 3


def test_whole_numbers(spark):
    values = ["12", "12.0", "12.00", " 7 ", "12.5", "abc", "NaN", "", None, "-1", "3000000000", "1e3", "12.", "+4"]
    assert one_column(spark, values, parse_whole_number) == [
        12, 12, 12, 7, None, None, None, None, None, -1, 3000000000, None, None, 4
    ]


def test_decimals(spark):
    values = ["12.5", "96.0", "-1", "0", ".5", "NaN", "Infinity", "1e5", "abc", "", None, "25000"]
    assert one_column(spark, values, parse_decimal) == [
        12.5, 96.0, -1.0, 0.0, 0.5, None, None, None, None, None, None, 25000.0
    ]


def test_iso_dates(spark):
    values = ["2020-05-17", "2020/06-17", "2020-02-30", "2020-5-1", "2020-05-17\n", "NaN", None]
    assert one_column(spark, values, parse_iso_date) == [dt.date(2020, 5, 17)] + [None] * 6


def test_day_first_dates(spark):
    values = ["5/3/2015", "05/03/2015", "5/03/2015", "05/3/2015", "31/02/2016", "2015-03-05",
              "5/3/2015\n", " 5/3/2015", "29/02/2016", "NaN", None]
    march5 = dt.date(2015, 3, 5)
    assert one_column(spark, values, parse_day_first_date) == [
        march5, march5, march5, march5, None, None, None, None, dt.date(2016, 2, 29), None, None
    ]


def test_flags(spark):
    values = ["t", "f", "T", "true", "1", "F", "", None]
    assert one_column(spark, values, parse_flag) == [True, False, None, None, None, None, None, None]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("KU-RING-GAI", "Ku-Ring-Gai"),
        ("ku-ring-gai", "Ku-Ring-Gai"),
        ("O'BREE", "O'Bree"),
        ("MCADOO", "Mcadoo"),
        ("o'connell (nsw)", "O'Connell (Nsw)"),
        ("THE HILLS SHIRE", "The Hills Shire"),
        ("ÉLAN-ÉCOLE", "Élan-École"),
        ("3RD STREET", "3rd Street"),
        ("abc ", "Abc "),
        ("  two  blanks", "  Two  Blanks"),
        ("a--b", "A--B"),
        ("", ""),
    ],
)
def test_title_case(spark, raw, expected):
    got = one_column(spark, [raw], title_case)[0]
    assert got == expected
    assert one_column(spark, [got], title_case)[0] == got


def test_labels_default(spark):
    assert one_column(spark, ["Entire apartment", "NaN", None, ""], label_or_default) == [
        "Entire apartment", "Unknown", "Unknown", "Unknown"
    ]


def test_months(spark):
    df = spark.createDataFrame([("12_2020.csv", dt.date(2021, 1, 10)), ("bad.csv", None)], "f string, d date")
    rows = df.select(file_month("f"), month_label("d")).collect()
    assert rows[0][0] == dt.date(2020, 12, 1) and rows[0][1] == "01-2021"
    assert rows[1][0] is None and rows[1][1] is None


def test_guarded_ratios(spark):
    df = spark.createDataFrame([(3, 2), (1, 0), (None, 4), (5, None)], "a int, b int")
    got = df.select(safe_ratio(F.col("a"), F.col("b"), 100.0), pct_change(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in got] == [150.0, None, None, None]
    assert [r[1] for r in got] == [50.0, None, None, None]


def test_shuffle_sizing():
    from lodgeflow.session import shuffle_partitions_for, warehouse_conf

    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024**4) == 409600
    assert warehouse_conf(10 * 1024**3)["spark.sql.shuffle.partitions"] == "40"


def test_title_case_laws_on_all_place_names(spark, sf001):
    from lodgeflow import jobs

    names = jobs.title_case_place_names(spark, sf001)
    broken = names.where(
        (title_case(F.col("title_name")) != F.col("title_name"))
        | (title_case(F.upper("raw_name")) != F.col("title_name"))
        | (title_case(F.lower("raw_name")) != F.col("title_name"))
    )
    assert names.count() > 0
    assert broken.count() == 0
