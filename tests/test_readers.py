"""Typed readers and landing manifests over small files written by the tests."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from ingestkit.sources.files import read_csv, read_parquet, read_parquet_merged
from ingestkit.sources.manifest import landing_manifest, processed_file_text
from ingestkit.spec import CsvDialect

IV = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("v", T.StringType())])


def write(path: str, text: str, gz: bool = False) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode("utf-8")
    with open(path, "wb") as fh:
        fh.write(gzip.compress(data) if gz else data)
    return path


def test_malformed_lines_keep_every_record(spark, scratch):
    path = write(f"{scratch}/m/a.csv", "1,a\nx,b\n3\n4,d,extra\n")
    rows = read_csv(spark, [path], IV, CsvDialect()).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([(1, "a"), (None, "b"), (3, None), (4, "d")], key=str)


def test_blank_lines_are_records_too(spark, scratch):
    text = '\n1,a\n\n  \n"2","b, \\"c\\""\n,\n'
    path = write(f"{scratch}/b/a.csv", text)
    want = [(None, None)] * 4 + [(1, "a"), (2, 'b, "c"')]
    assert sorted(map(tuple, read_csv(spark, [path], IV, CsvDialect()).collect()), key=str) == sorted(want, key=str)
    placed = read_csv(spark, [path], IV, CsvDialect(), with_position=True).orderBy("_block_start", "_record_pos")
    assert [r["id"] for r in placed.collect()] == [None, 1, None, None, 2, None]


def test_dialect_header_pipe_doubled_quotes_multiline(spark, scratch):
    text = (
        "﻿id|v\n"
        '1|"say ""hi"""\n'
        '2|"two\nlines | kept"\n'
        "3|  padded  \n"
    )
    path = write(f"{scratch}/d/a.csv", text)
    dialect = CsvDialect(header=True, delimiter="|", quote='"', escape='"', multiline=True)
    rows = {r.id: r.v for r in read_csv(spark, [path], IV, dialect).collect()}
    assert rows == {1: 'say "hi"', 2: "two\nlines | kept", 3: "  padded  "}


def test_plain_and_gzip_give_the_same_rows(spark, scratch):
    body = "1,a\r\n2,b\r\n"
    plain = write(f"{scratch}/g/p.csv", body)
    packed = write(f"{scratch}/g/z.csv.gz", body, gz=True)
    a = sorted(map(tuple, read_csv(spark, [plain], IV, CsvDialect()).collect()))
    b = sorted(map(tuple, read_csv(spark, [packed], IV, CsvDialect()).collect()))
    assert a == b == [(1, "a"), (2, "b")]


def test_empty_csv_file_gives_no_rows(spark, scratch):
    path = write(f"{scratch}/e/empty.csv", "")
    assert read_csv(spark, [path], IV, CsvDialect()).count() == 0


def test_parquet_binds_by_name_and_narrows_dates(spark, scratch):
    os.makedirs(f"{scratch}/p", exist_ok=True)
    ts = pa.timestamp("us", tz="UTC")
    v1 = pa.table({"b": ["x"], "day": pa.array([dt.datetime(2026, 1, 2, 23, 30)], ts)})
    v2 = pa.table({"day": pa.array([dt.datetime(2026, 1, 3)], ts), "b": ["y"], "extra": [1], "t": [2.5]})
    pq.write_table(v1, f"{scratch}/p/v1.parquet")
    pq.write_table(v2, f"{scratch}/p/v2.parquet")
    target = T.StructType(
        [T.StructField("b", T.StringType()), T.StructField("day", T.DateType()), T.StructField("t", T.DoubleType())]
    )
    rows = sorted(tuple(r) for r in read_parquet(spark, [f"{scratch}/p/v1.parquet", f"{scratch}/p/v2.parquet"], target).collect())
    assert rows == [("x", dt.date(2026, 1, 2), None), ("y", dt.date(2026, 1, 3), 2.5)]
    merged = read_parquet_merged(spark, [f"{scratch}/p/v1.parquet", f"{scratch}/p/v2.parquet"])
    assert set(merged.columns) == {"b", "day", "extra", "t"}
    assert merged.count() == 2


def test_manifest_rules_and_file_text(spark, scratch):
    root = f"{scratch}/store"
    folder = f"{root}/landing/x/"
    for name in ["b.csv", "a.txt", "c.csv.gz", "d.tsv", "notes.md", "_SUCCESS", ".a.txt.crc", "e.parquet"]:
        write(folder + name, "")
    os.makedirs(folder + "_checkpoint", exist_ok=True)
    m = landing_manifest(spark, "/landing/x/", "csv", root)
    assert sorted(r.name for r in m.collect()) == ["a.txt", "b.csv", "c.csv.gz", "d.tsv"]
    assert all(r.path == "/landing/x/" + r.name for r in m.collect())
    text = processed_file_text(m).first()["processed_file"]
    assert text == "a.txt, b.csv, c.csv.gz, d.tsv"
    pm = landing_manifest(spark, "/landing/x/", "parquet", root)
    assert [r.name for r in pm.collect()] == ["e.parquet"]
    assert landing_manifest(spark, "/landing/missing/", "csv", root).count() == 0


def test_many_files_are_listed_by_few_tasks(spark, scratch):
    for i in range(60):
        pq.write_table(pa.table({"id": pa.array([i], pa.int64())}), f"{scratch}/{i}.parquet")
    context = spark.sparkContext
    context.setJobGroup(scratch, "listing")
    try:
        found = read_parquet(spark, [f"{scratch}/{i}.parquet" for i in range(60)], T.StructType([T.StructField("id", T.LongType())]))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(scratch) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= context.defaultParallelism
    assert found.count() == 60
