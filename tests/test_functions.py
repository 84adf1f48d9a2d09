"""Column expressions on hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from agroweather.functions.agro import growing_degree_days, reference_et0, vapor_pressure_deficit
from agroweather.functions.dates import normalize_dates, parse_compact_dates
from agroweather.functions.numbers import decimal_text, finite_or_null

D = dt.date(2015, 1, 5)


@pytest.mark.parametrize("text,expected", [
    ("2015-01-05", D), ("2015-1-5", D), ("20150105", D), (" 2015-01-05 ", D), ("\t2015-1-5\t", D),
    ("\n20150105 ", D), ("20150230", None), ("2015", None), ("20150105.0", None), ("", None),
    (None, None), ("n/a", None), ("1600-01-01", None), ("2263-01-01", None), ("1677-01-01", dt.date(1677, 1, 1)),
])
def test_normalize_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(normalize_dates(F.col("s")).alias("d")).first()["d"] == expected


@pytest.mark.parametrize("text,expected", [
    ("20150105", D), ("150105", None), ("201501051", None), ("2015-01-05", None), ("", None),
    ("0150105", None), ("20150229", None), ("20160229", dt.date(2016, 2, 29)),
])
def test_parse_compact_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_compact_dates(F.col("s")).alias("d")).first()["d"] == expected


def test_growing_degree_days(spark):
    df = spark.createDataFrame([(5.0,), (10.0,), (12.5,), (None,)], "t double")
    got = [r[0] for r in df.select(growing_degree_days("t")).collect()]
    assert got == [0.0, 0.0, 2.5, None]


def test_vapor_pressure_deficit(spark):
    df = spark.createDataFrame([(20.0, 50.0), (20.0, 100.0), (20.0, 105.0), (20.0, None),
                                (-237.3, 50.0), (float("inf"), 50.0)], "t double, rh double")
    got = [r[0] for r in df.select(vapor_pressure_deficit("t", "rh")).collect()]
    assert round(got[0], 6) == 1.169141
    assert got[1:] == [0.0, 0.0, None, None, None]


def test_reference_et0(spark):
    df = spark.createDataFrame([(20.0, 20.0), (-20.0, 20.0), (float("nan"), 20.0)], "t double, r double")
    got = [r[0] for r in df.select(reference_et0("t", "r")).collect()]
    assert [round(v, 6) for v in got[:2]] == [2.006572, -0.116785]
    assert got[2] is None


def test_finite_or_null_and_fill_codes(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("inf"),), (float("-inf"),), (-999.0,), (None,)],
                               "v double")
    plain = [r[0] for r in df.select(finite_or_null("v")).collect()]
    coded = [r[0] for r in df.select(finite_or_null("v", [-999.0])).collect()]
    assert plain == [1.0, None, None, None, -999.0, None]
    assert coded == [1.0, None, None, None, None, None]


def test_decimal_text(spark):
    df = spark.createDataFrame([(40.33,), (-87.0,), (-129.05,), (0.0,)], "v double")
    assert [r[0] for r in df.select(decimal_text("v")).collect()] == ["40.33", "-87.0", "-129.05", "0.0"]
