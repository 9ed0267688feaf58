"""Strict typing of text fields: plain forms type, everything else is null."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.functions.parsing import fails_type, strict_cast


def typed(spark, values, dtype):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(strict_cast(F.col("s"), dtype)).collect()]


def test_integers(spark):
    got = typed(spark, ["12", "-3", "+4", " 5", "5 ", "two", "", None, "1.0", "99999999999"], T.IntegerType())
    assert got == [12, -3, 4, None, None, None, None, None, None, None]


def test_decimals_respect_scale(spark):
    got = typed(spark, ["10.49", "-1034.77", "1,204.50", "3", "3.", "1.234", "N/A", ".5"], T.DecimalType(12, 2))
    assert got == [Decimal("10.49"), Decimal("-1034.77"), None, Decimal("3.00"), Decimal("3.00"), None, None, None]


def test_timestamps_are_utc(spark):
    got = typed(
        spark,
        ["2026-01-23 13:45:59", "2026-01-23T13:12:39.250000", "2026-01-23T13:12:39", "05/03/2026",
         "2026-01-23", "2026-02-30 00:00:00"],
        T.TimestampType(),
    )
    utc = dt.timezone.utc
    assert got[0].astimezone(utc) == dt.datetime(2026, 1, 23, 13, 45, 59, tzinfo=utc)
    assert got[1].astimezone(utc) == dt.datetime(2026, 1, 23, 13, 12, 39, 250000, tzinfo=utc)
    assert got[2].astimezone(utc) == dt.datetime(2026, 1, 23, 13, 12, 39, tzinfo=utc)
    assert got[3:] == [None, None, None]


def test_dates(spark):
    got = typed(spark, ["2026-01-24", "21/01/2026", "2026-13-01", ""], T.DateType())
    assert got == [dt.date(2026, 1, 24), None, None, None]


def test_strings_keep_spaces_and_empty_is_null(spark):
    assert typed(spark, ["HUB-JL5   ", " a", "", None], T.StringType()) == ["HUB-JL5   ", " a", None, None]


@pytest.mark.parametrize(
    "value,bad", [("12", False), ("", False), (None, False), ("x", True), ("1,2", True)]
)
def test_fails_type(spark, value, bad):
    df = spark.createDataFrame([(value,)], "s string")
    assert df.select(fails_type(F.col("s"), T.IntegerType())).first()[0] is bad
