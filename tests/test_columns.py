"""Lineage, trimming, date narrowing and open record versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.functions.columns import (
    LINEAGE_COLUMNS,
    open_record_versions,
    stamp_lineage,
    timestamp_to_date,
    trim_trailing_spaces,
)

NOW = dt.datetime(2024, 9, 26, 17, 0, 0, 123456, tzinfo=dt.timezone.utc)


def test_lineage_appends_in_order_and_replaces_in_place(spark):
    df = spark.createDataFrame([("a", "old"), ("b", None)], "k string, env string")
    out = stamp_lineage(df, "svc", NOW)
    assert out.columns == ["k", "env", "dw_load_dttm", "dlk_created_by", "dlk_created_time", "dlk_updated_by", "dlk_updated_time"]
    rows = out.collect()
    assert len(rows) == 2
    assert {r.env for r in rows} == {"svc"}
    assert rows[0].dw_load_dttm.astimezone(dt.timezone.utc) == NOW
    fresh = stamp_lineage(spark.createDataFrame([("a",)], "k string"), "svc", NOW)
    assert fresh.columns == ["k", *LINEAGE_COLUMNS]


def test_trim_removes_trailing_spaces_only(spark):
    df = spark.createDataFrame(
        [(" a  ", 1), ("b\t ", 2), ("c \n", 3), ("   ", 4), (None, 5)], "s string, n int"
    )
    got = [r.s for r in trim_trailing_spaces(df).collect()]
    assert got == [" a", "b\t", "c \n", "", None]


def test_timestamp_to_date_pairs_names_ignoring_case(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 2, 23, 30, tzinfo=dt.timezone.utc), dt.datetime(2026, 1, 2, 23, 30, tzinfo=dt.timezone.utc)), (None, None)],
        "Scan_Date timestamp, other timestamp",
    )
    target = T.StructType([T.StructField("scan_date", T.DateType()), T.StructField("other", T.TimestampType())])
    out = timestamp_to_date(df, target)
    assert [f.dataType for f in out.schema.fields] == [T.DateType(), T.TimestampType()]
    assert [r[0] for r in out.collect()] == [dt.date(2026, 1, 2), None]


def test_open_record_versions(spark):
    df = spark.createDataFrame([("a",)], "k string")
    out = open_record_versions(df, NOW)
    row = out.select(
        "iscurrent",
        F.unix_micros("effective_start_date").alias("start"),
        F.unix_micros("effective_end_date").alias("end"),
    ).first()
    assert row.iscurrent == "Y"
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    assert row.start == (NOW.replace(microsecond=0) - epoch) // dt.timedelta(microseconds=1)
    end = dt.datetime(9999, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)
    assert row.end == (end - epoch) // dt.timedelta(microseconds=1)
