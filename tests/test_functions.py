"""Column expressions and distribution functions on small hand-made rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from panelkit.functions import codes
from panelkit.functions.strict import strict_avg, strict_max, strict_min, strict_sum


def _one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_zero_pad_never_truncates(spark):
    df = spark.createDataFrame([(6,), (1234,), (None,)], "x int")
    got = [r[0] for r in df.select(codes.zero_pad("x", 3)).collect()]
    assert got == ["006", "1234", None]
    got2 = [r[0] for r in df.select(codes.zero_pad("x", 2)).collect()]
    assert got2 == ["06", "1234", None]


def test_fips_code_writes_missing_parts_as_na(spark):
    df = spark.createDataFrame([(36, 29), (None, None), (1, None), (6, 1234)], "s int, c int")
    got = [r[0] for r in df.select(codes.fips_code("s", "c")).collect()]
    assert got == ["36029", "NANA", "01NA", "061234"]


def test_zip_from_area_counts_characters(spark):
    df = spark.createDataFrame([("ZCTA5 00601",), ("abc",), (None,), ("ZCTA5 ü1",), ("123456",)], "a string")
    got = [r[0] for r in df.select(codes.zip_from_area("a")).collect()]
    assert got == ["00601", "", None, "ü1", ""]


def test_parse_money_accepts_plain_numbers_only(spark):
    df = spark.createDataFrame([("52,762",), (".",), ("12f",), (None,), ("",), ("-1,000.5",), ("1e5",), (" 7",)], "m string")
    got = [r[0] for r in df.select(codes.parse_money("m")).collect()]
    assert got == [52762.0, None, None, None, None, -1000.5, None, None]


def test_income_estimate_code_book(spark):
    df = spark.createDataFrame([(3,), (27,), (28,), (None,), (5,)], "c int")
    got = [r[0] for r in df.select(codes.income_estimate("c")).collect()]
    assert got == [4999.0, 100000.0, None, None, None]


def test_income_rank_ties_and_missing_are_high(spark):
    df = spark.createDataFrame([(49999.0, 50000.0), (49999.0, 49999.0), (None, 50000.0), (1.0, None)], "e double, m double")
    got = [r[0] for r in df.select(codes.income_rank("e", "m")).collect()]
    assert got == ["Low-Income", "High-Income", "High-Income", "High-Income"]
    strict = [r[0] for r in df.select(codes.income_rank("e", "m", missing_is_high=False)).collect()]
    assert strict == ["Low-Income", "High-Income", None, None]


def test_relabel_levels_matches_text(spark):
    df = spark.createDataFrame([("1",), ("2",), ("Low-Income",), (None,)], "x string")
    got = [r[0] for r in df.select(codes.relabel_levels("x", [1, 2], ["Low-Income", "High-Income"])).collect()]
    assert got == ["Low-Income", "High-Income", None, None]


def test_household_age(spark):
    rows = [(0, 5), (4, 0), (4, 7), (0, 0), (None, 5), (5, None)]
    df = spark.createDataFrame(rows, "m int, f int")
    got = [r[0] for r in df.select(codes.household_age("m", "f")).collect()]
    assert got == [5.0, 4.0, 5.5, 0.0, None, None]


def test_household_college(spark):
    df = spark.createDataFrame([(4, 0), (3, 3), (None, 5), (None, 2)], "m int, f int")
    got = [r[0] for r in df.select(codes.household_college("m", "f")).collect()]
    assert got == [1, 0, 1, None]


def test_household_employed(spark):
    df = spark.createDataFrame([(3, 9), (0, 9), (None, 1), (None, 9)], "m int, f int")
    got = [r[0] for r in df.select(codes.household_employed("m", "f")).collect()]
    assert got == [1, 0, 1, None]


def test_strict_aggregates(spark):
    df = _one_col(spark, [1.0, None, 3.0], "x double")
    r = df.agg(strict_sum("x"), strict_avg("x"), strict_min("x"), strict_max("x"), F.avg("x")).first()
    assert list(r) == [None, None, None, None, 2.0]
    empty = _one_col(spark, [], "x double")
    assert empty.agg(strict_sum("x")).first()[0] == 0
    full = _one_col(spark, [1.0, 2.0, 3.0], "x double")
    assert list(full.agg(strict_sum("x"), strict_avg("x"), strict_min("x"), strict_max("x")).first()) == [6.0, 2.0, 1.0, 3.0]


def test_money_with_a_line_break_is_no_number(spark):
    df = spark.createDataFrame([("52,762",), ("52,762\n",)], "m string")
    assert [r[0] for r in df.select(codes.parse_money("m")).collect()] == [52762.0, None]
