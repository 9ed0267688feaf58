"""Physical plans: loads read only what they need and do not shuffle; lookups broadcast."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from ingestkit.functions.columns import stamp_lineage
from ingestkit.plans.scan_reports import latest_per_uid
from ingestkit.sources.files import read_csv, read_parquet
from ingestkit.spec import CsvDialect


def plan_of(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_parquet_read_prunes_columns_and_does_not_shuffle(spark, scratch, capsys):
    os.makedirs(f"{scratch}/p")
    pq.write_table(pa.table({"a": [1], "b": ["x"], "unwanted": ["y" * 10]}), f"{scratch}/p/f.parquet")
    target = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    batch = stamp_lineage(read_parquet(spark, [f"{scratch}/p/f.parquet"], target), "svc", dt.datetime(2024, 1, 1))
    plan = plan_of(batch, capsys)
    assert "unwanted" not in plan
    assert "Exchange" not in plan


def test_csv_load_plan_is_one_stage(spark, scratch, capsys):
    os.makedirs(f"{scratch}/c")
    with open(f"{scratch}/c/a.csv", "w") as fh:
        fh.write("1,a\n")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("v", T.StringType())])
    plan = plan_of(stamp_lineage(read_csv(spark, [f"{scratch}/c/a.csv"], schema, CsvDialect()), "svc",
                                 dt.datetime(2024, 1, 1)), capsys)
    assert "Exchange" not in plan
    assert "codegen id" in plan


def test_small_listing_is_broadcast_to_the_scan_rows(spark, capsys):
    scans = spark.createDataFrame(
        [(1, "u1", "p", "s", "h", "t", dt.datetime(2026, 1, 1), 1.0)] * 3,
        "file_id long, scan_uid string, parcel_no string, shipper_account string, hub_code string, "
        "scan_type string, scanned_at timestamp, weight_kg double",
    )
    landing = spark.createDataFrame([(1, dt.datetime(2026, 1, 2), "/landing/x/f.parquet")],
                                    "file_id long, modified_at timestamp, path string")
    plan = plan_of(latest_per_uid(scans, landing), capsys)
    assert "BroadcastHashJoin" in plan
