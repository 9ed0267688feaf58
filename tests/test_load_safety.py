"""Loads that fail, stop or meet odd files: no row or file is lost, doubled or stranded.

File contents are made up for the tests, damaged ones included.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

import ingestkit.plans.ingest as batch
import ingestkit.streaming.file_stream as stream
from ingestkit.functions.csvtext import field_count
from ingestkit.functions.parsing import INTEGER_FORM
from ingestkit.tables import create_target_table, read_target
from test_ingest import T1, T2, T3, Landing


def land_parquet(z, name, ids, **columns):
    path = z.land(name, [])
    pq.write_table(pa.table({"id": pa.array(ids, pa.int32()), "v": [f"v{i}" for i in ids], **columns}), path)
    return path


@pytest.mark.parametrize("load_type", ["full_load", "incremental_load"])
def test_a_run_after_a_failed_write_reads_what_is_there_now(spark, scratch, load_type):
    z = Landing(spark, scratch, fmt="parquet", load_type=load_type)
    bad = z.land("a.parquet", ["this is not a Parquet file"])
    with pytest.raises(Exception):
        z.run(T1)
    os.remove(bad)
    land_parquet(z, "b.parquet", [1, 2])
    land_parquet(z, "c.parquet", [3])
    row = z.run(T2)
    assert row.execution_status == "success" and z.rows() == [(1, "v1"), (2, "v2"), (3, "v3")]
    assert z.landed() == [] and z.archived() == ["b.parquet", "c.parquet"]


@pytest.mark.parametrize("load_type", ["full_load", "incremental_load"])
def test_rows_of_an_incomplete_write_are_taken_out_again(spark, scratch, monkeypatch, load_type):
    z = Landing(spark, scratch, load_type=load_type)
    z.land("a.csv", ["1,a"])
    z.run(T1)
    z.land("b.csv", ["2,b", "3,c"])
    real = batch.write_batch
    with monkeypatch.context() as m:
        m.setattr(batch, "write_batch", lambda df, *a, **k: (df.count(), real(df.limit(1), *a, **k)))
        assert z.run(T2).execution_status == "failure"
    assert z.rows() == [(1, "a")] and z.landed() == ["b.csv"]
    assert z.run(T3).execution_status == "success"
    assert z.rows() == ([(1, "a")] if load_type == "incremental_load" else []) + [(2, "b"), (3, "c")]


@pytest.mark.parametrize("processing", ["structured_api", "structured_streaming"])
def test_a_folder_without_a_final_slash_is_archived(spark, scratch, processing):
    z = Landing(spark, scratch, load_type="incremental_load", processing=processing)
    z.spec = z.spec.with_options(source_loc="/landing/ds", archive_loc="/archive/ds")
    z.land("a.csv", ["1,a"])
    z.run(T1)
    z.run(T2)
    assert z.rows() == [(1, "a")] and z.landed() == [] and z.archived() == ["a.csv"]


def test_files_of_a_stopped_stream_run_are_settled_by_the_next(spark, scratch, monkeypatch):
    z = Landing(spark, scratch, load_type="incremental_load", processing="structured_streaming")
    z.land("a.csv", ["1,a", "2,b"])

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(stream, "finish_run", stop)
        with pytest.raises(KeyboardInterrupt):
            z.run(T1)
    assert z.landed() == ["a.csv"]
    z.land("b.csv", ["3,c"])
    row = z.run(T2)
    assert (row.execution_status, row.source_count, row.processed_file) == ("success", 3, "a.csv, b.csv")
    assert z.rows() == [(1, "a"), (2, "b"), (3, "c")] and z.landed() == []
    z.land("c.csv", ["4,d"])
    assert z.run(T3).processed_file == "c.csv"


def test_a_failed_stream_reload_leaves_the_target_alone(spark, scratch, monkeypatch):
    z = Landing(spark, scratch, processing="auto_loader")
    z.land("a.csv", ["1,a"])
    z.run(T1)
    z.land("b.csv", ["2,b"])
    z.land("c.csv", ["3,c"])
    real = stream.write_batch

    def fail_second(df, table, load_id, **options):
        if load_id.endswith("b000000001"):
            raise OSError("made-up failure")
        real(df, table, load_id, **options)

    with monkeypatch.context() as m:
        m.setattr(stream, "write_batch", fail_second)
        with pytest.raises(Exception):
            z.run(T2, max_files=1)
    assert z.rows() == [(1, "a")]
    z.run(T3)
    assert z.rows() == [(2, "b"), (3, "c")]


@pytest.mark.parametrize("processing", ["structured_api", "structured_streaming", "auto_loader"])
def test_date_files_checkpoint_names_and_missing_lineage(spark, scratch, processing):
    z = Landing(spark, scratch, fmt="parquet", load_type="incremental_load", processing=processing)
    z.table += "_dates"
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("day", T.DateType())])
    create_target_table(spark, z.table, schema, f"{scratch}/warehouse/dates")
    z.spec = z.spec.with_options(target_table=z.table)
    day = dt.date(2026, 3, 1)
    land_parquet(z, "a.parquet", [1], day=pa.array([day], pa.date32()))
    land_parquet(z, "x_checkpoint.parquet", [2], day=pa.array([day], pa.date32()))
    z.run(T1)
    rows = read_target(spark, z.table).collect()
    assert [(r["id"], r["day"], r["dlk_created_by"]) for r in rows] == [(1, day, "svc")]
    assert z.landed() == ["x_checkpoint.parquet"]


def test_schema_inference_skips_empty_files(spark, scratch):
    z = Landing(spark, scratch, fmt="parquet")
    land_parquet(z, "a.parquet", [1])
    open(z.land("b.parquet", []), "w").close()
    schema = stream.infer_and_store_schema(spark, z.spec, z.root, z.state)
    assert schema.names == ["id", "v"]


def test_an_empty_first_field_counts(spark):
    lines = [(",b", 2), (",", 2), (",,", 3), ("a,b", 2), ("", 1), ('"x,y",z', 2)]
    got = spark.createDataFrame(lines, "line string, n int").select("line", field_count("line").alias("n")).collect()
    assert [(r["line"], r["n"]) for r in got] == lines


def test_a_line_break_is_no_part_of_a_number(spark):
    df = spark.createDataFrame([("12",), ("12\n",)], "v string")
    assert [r[0] for r in df.select(df.v.rlike(INTEGER_FORM)).collect()] == [True, False]
