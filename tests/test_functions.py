"""Parsers, missing markers and rounding on small hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from orderlens.functions import is_missing, null_if_missing, parse_decimal, parse_timestamp, round2, round2_sum


def test_missing_markers(spark):
    df = spark.createDataFrame(
        [(None,), ("",), ("  ",), (" NA ",), ("N/A",), ("n/a",), ("NaN",), ("nan",), ("null",), ("NULL",),
         ("na",), ("None",), ("abc",), (" West",)],
        "v string",
    )
    rows = df.select(is_missing(F.col("v")).alias("m"), null_if_missing(F.col("v")).alias("k")).collect()
    assert [r.m for r in rows] == [True] * 10 + [False] * 4
    assert rows[-1].k == " West"


def test_parse_timestamp_formats_and_invalid_dates(spark):
    cases = [
        ("2021-03-04", dt.datetime(2021, 3, 4)),
        (" 2021-03-04 ", dt.datetime(2021, 3, 4)),
        ("2021-03-04 23:59:59", dt.datetime(2021, 3, 4, 23, 59, 59)),
        ("3/4/2021", dt.datetime(2021, 3, 4)),
        ("12/31/2020", dt.datetime(2020, 12, 31)),
        ("03/04/2021", dt.datetime(2021, 3, 4)),
        ("2021-02-30", None),
        ("2021-13-45", None),
        ("2/30/2020", None),
        ("31.02.2020", None),
        ("2020/07/04", None),
        ("00/00/0000", None),
        ("2021-03-04 24:00:00", None),
        ("2021-3-4", None),
        ("junk", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("t"))).collect()]
    assert got == [e for _, e in cases]


def test_parse_decimal_accepts_plain_numbers_only(spark):
    cases = [
        ("87.44", 87.44), (" 4 ", 4.0), ("3.0", 3.0), ("-12.5", -12.5), ("+7", 7.0), (".5", 0.5),
        ("1e3", 1000.0), ("2.5E-1", 0.25), ("0", 0.0),
        ("12,5", None), ("20%", None), ("$1,204.50", None), ("abc", None), ("NaN", None),
        ("inf", None), ("-", None), ("two", None), ("#VALUE!", None), ("1e999", None), ("", None), (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_decimal(F.col("t"))).collect()]
    assert got == [e for _, e in cases]


def test_round2_is_half_even_on_scaled_doubles(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.675,), (-1.005,), (None,)], "x double")
    got = [r[0] for r in df.select(round2(F.col("x"))).collect()]
    assert got == [0.12, 0.14, 2.68, -1.0, None]


def test_round2_sum_is_half_even_on_exact_decimals(spark):
    df = spark.createDataFrame([("12.345",), ("12.355",), ("-0.125",)], "x string")
    got = [r[0] for r in df.select(round2_sum(F.col("x").cast("decimal(38,10)"))).collect()]
    assert got == [12.34, 12.36, -0.12]
