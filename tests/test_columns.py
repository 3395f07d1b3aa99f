"""Column functions on hand-made edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from estatelens.functions import (clean_label, contains_flag, in_analysis_window,
                                  parse_deed_date, round_half_even, safe_divide,
                                  to_finite_double)


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_parse_deed_date(spark):
    values = ["05-03-2020", "5-3-2020", "31-02-2020", "2020-03-05", "05-03-20",
              "05/03/2020", " 05-03-2020", "", "NULL", None, "15-06-1421"]
    got = [r[0] for r in one_col(spark, values, "string")
           .select(parse_deed_date("v")).collect()]
    assert got == [dt.date(2020, 3, 5), dt.date(2020, 3, 5), None, None, None, None,
                   None, None, None, None, dt.date(1421, 6, 15)]


def test_analysis_window_bounds(spark):
    values = ["15-06-1420", "31-12-1989", "01-01-1990", "31-12-2024", "01-01-2025"]
    df = one_col(spark, values, "string").select(
        F.col("v"), in_analysis_window(parse_deed_date("v")).alias("keep"))
    assert [r.v for r in df.collect() if r.keep] == ["01-01-1990", "31-12-2024"]


def test_to_finite_double_text(spark):
    values = ["12", "1e3", "-3.5", "1,000", "12d", "NaN", "inf", "N/A", " 12", None]
    df = one_col(spark, values, "string")
    got = [r[0] for r in df.select(to_finite_double("v", df.schema["v"].dataType)).collect()]
    assert got == [12.0, 1000.0, -3.5, None, None, None, None, None, None, None]


def test_to_finite_double_numbers(spark):
    df = one_col(spark, [1.5, float("nan"), float("inf"), None], "double")
    got = [r[0] for r in df.select(to_finite_double("v", df.schema["v"].dataType)).collect()]
    assert got == [1.5, None, None, None]


def test_safe_divide(spark):
    df = spark.createDataFrame([(1000.0, 10.0), (1000.0, 0.0), (1000.0, None)],
                               "w double, a double")
    assert [r[0] for r in df.select(safe_divide("w", "a")).collect()] == [100.0, None, None]


@pytest.mark.parametrize("value,expected", [(0.125, 0.12), (1.015, 1.01), (2.675, 2.68),
                                            (-0.125, -0.12), (3.0, 3.0)])
def test_round_half_even(spark, value, expected):
    df = one_col(spark, [value], "double")
    assert df.select(round_half_even("v")).first()[0] == expected


def test_clean_label(spark):
    df = one_col(spark, ["\tVilla  ", " ", None, "", "UNIT", "a b "], "string")
    assert [r[0] for r in df.select(clean_label("v")).collect()] == \
        ["Villa", "Unknown", "Unknown", "Unknown", "UNIT", "a b"]


def test_contains_flag(spark):
    df = one_col(spark, ["Residential / Commercial", "residential", None], "string")
    got = [(r[0], r[1]) for r in df.select(contains_flag("v", "Residential"),
                                           contains_flag("v", "Commercial")).collect()]
    assert got == [(1, 1), (0, 0), (0, 0)]
