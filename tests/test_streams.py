"""Stream loads: what counts as a file, single files, options, and scans that repeat.

File contents are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ingestkit.operators.writes import align_to_target, write_partition
from ingestkit.sources.files import number_lines, read_lines
from ingestkit.spec import ConfigError
from ingestkit.streaming import file_stream
from ingestkit.streaming.file_stream import micro_batch_report, stream_files
from ingestkit.streaming.scan_dedupe import run_scan_dedupe
from test_ingest import T1, T2, Landing


def test_empty_files_take_places_in_micro_batches(spark, scratch):
    z = Landing(spark, scratch, load_type="incremental_load", processing="auto_loader")
    for name, lines in [("a.csv", ["1,a"]), ("b.csv", []), ("c.csv", []), ("d.csv", ["2,b", "3,c"]), ("e.csv", ["4,d"])]:
        z.land(name, lines)
    assert z.run(T1, max_files=2).processed_file == "a.csv, b.csv, c.csv, d.csv, e.csv"
    report = micro_batch_report(spark, z.spec, f"{z.state}/ds").orderBy("batch_no").collect()
    assert [tuple(r) for r in report] == [(0, 2, 1, 1), (1, 2, 2, 3), (2, 1, 1, 4)]
    assert z.landed() == []


def test_a_long_stream_log_is_read_once(spark, scratch):
    z = Landing(spark, scratch, load_type="incremental_load", processing="auto_loader")
    names = [f"{i:02d}.csv" for i in range(12)]
    for i, name in enumerate(names):
        z.land(name, [f"{i},a"])
    assert z.run(T1, max_files=1).processed_file == ", ".join(names)
    taken = stream_files(spark, z.spec, f"{z.state}/ds/checkpoints/gen-000000")
    assert sorted((r.file_entry, r.name) for r in taken.collect()) == list(enumerate(names))
    # ten entries were compacted into one file, which replaces them
    assert len(taken.inputFiles()) == 3


def test_micro_batches_share_what_a_run_looks_up_once(spark, scratch, monkeypatch):
    looked_up = []
    real = file_stream.add_lineage_columns
    monkeypatch.setattr(file_stream, "add_lineage_columns", lambda *args: looked_up.append(args[0]) or real(*args))
    z = Landing(spark, scratch, load_type="incremental_load", processing="auto_loader")
    for i in range(3):
        z.land(f"{i}.csv", [f"{i},a"])
    z.run(T1, max_files=1)
    assert z.rows() == [(0, "a"), (1, "a"), (2, "a")] and looked_up == [z.table]
    assert micro_batch_report(spark, z.spec, f"{z.state}/ds").count() == 3


def test_a_column_added_after_alignment_is_null(spark, scratch):
    z = Landing(spark, scratch, load_type="incremental_load", processing="auto_loader")
    rows = align_to_target(spark.createDataFrame([(1, "a")], "id int, v string"), z.table)
    spark.sql(f"ALTER TABLE {z.table} ADD COLUMNS (colour string)")
    write_partition(rows, z.table, "load")
    assert [(r.id, r.v, r.colour) for r in spark.table(z.table).collect()] == [(1, "a", None)]


def test_a_stream_can_read_one_file_of_a_folder(spark, scratch):
    z = Landing(spark, scratch, load_type="incremental_load", processing="structured_streaming")
    z.spec = z.spec.with_options(source_loc="/landing/ds/in[1] x.csv")
    z.land("in[1] x.csv", ["1,a"])
    z.land("in1 x.csv", ["2,b"])
    row = z.run(T1)
    assert z.rows() == [(1, "a")] and z.landed() == ["in1 x.csv"]
    assert row.processed_file == "in[1] x.csv" and len(z.archived()) == 1


def test_a_stream_load_can_add_columns_its_files_carry(spark, scratch):
    z = Landing(spark, scratch, fmt="parquet", load_type="incremental_load", processing="auto_loader")
    path = z.land("a.parquet", [])
    pq.write_table(pa.table({"id": pa.array([1], pa.int32()), "v": ["a"], "colour": ["red"]}), path)
    z.run(T1, evolve_schema=True)
    assert [r.colour for r in spark.table(z.table).collect()] == ["red"]


@pytest.mark.parametrize("processing, option", [
    ("structured_streaming", {"quarantine_table": "q.rejects"}), ("structured_api", {"keep_existing": True}),
])
def test_an_option_the_path_lacks_is_an_error(spark, scratch, processing, option):
    z = Landing(spark, scratch, processing=processing)
    z.land("a.csv", ["1,a"])
    with pytest.raises(ConfigError):
        z.run(T1, **option)
    assert z.landed() == ["a.csv"] and z.rows() == []


def test_lines_are_numbered_across_splits(spark, scratch):
    paths = []
    for name, n in [("a.txt", 400), ("b.txt", 3), ("c.txt", 90)]:
        paths.append(f"{scratch}/{name}")
        with open(paths[-1], "w") as fh:
            fh.writelines(f"{name} {i}\n" for i in range(1, n + 1))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_lines(spark, paths)
        some = number_lines(lines.where("line like '%7'"), lines).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(some) == 40 + 9
    assert all(r.line.split()[1] == str(r.line_no) for r in some)


def test_scans_do_not_depend_on_how_files_are_batched(spark, scratch):
    day = dt.datetime(2026, 3, 1)

    def scan(uid, hours, note):
        return {"scan_uid": uid, "scanned_at": None if hours is None else day + dt.timedelta(hours=hours), "note": note}

    files = [
        [scan("a", 40, "a again"), scan("b", 500, "b")],
        [scan("a", 0, "a"), scan("late", -300, "late"), scan(None, 1, "no uid"), scan("c", None, "no time")],
        [scan("a", 88, "a third"), scan("a", 137, "a anew"), scan("b", 500, "b"), scan(None, 1, "no uid")],
    ]
    os.makedirs(f"{scratch}/in")
    types = pa.schema([("scan_uid", pa.string()), ("scanned_at", pa.timestamp("us", "UTC")), ("note", pa.string())])
    for i, rows in enumerate(files):
        path = f"{scratch}/in/{i}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema=types), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    schema = spark.read.parquet(f"{scratch}/in").schema
    want = ["a", "a anew", "b", "late", "no time", "no uid", "no uid"]
    for max_files in (1, None):
        out = f"{scratch}/out-{max_files}"
        kept = run_scan_dedupe(spark, f"{scratch}/in", schema, f"{out}/log", f"{out}/checkpoint", max_files=max_files)
        assert sorted(r.note for r in kept.collect()) == want


@pytest.mark.parametrize("processing", ["structured_streaming", "auto_loader"])
def test_a_late_file_with_an_old_time_is_loaded(spark, scratch, processing):
    z = Landing(spark, scratch, load_type="incremental_load", processing=processing)
    z.land("new.csv", ["1,a"])
    z.run(T1)
    path = z.land("late.csv", ["2,b"])
    os.utime(path, (1_000_000_000, 1_000_000_000))
    assert z.run(T2).processed_file == "late.csv" and z.rows() == [(1, "a"), (2, "b")]


def test_late_scans_in_an_old_file_are_kept(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for uid, time in (("new", 1_700_000_000), ("late", 1_000_000_000)):
        path = f"{scratch}/in/{uid}.parquet"
        pq.write_table(pa.table({"scan_uid": [uid], "scanned_at": pa.array([dt.datetime(2026, 3, 1)], pa.timestamp("us", "UTC"))}), path)
        os.utime(path, (time, time))
        kept = run_scan_dedupe(spark, f"{scratch}/in", spark.read.parquet(path).schema, f"{scratch}/log", f"{scratch}/checkpoint")
    assert sorted(r.scan_uid for r in kept.collect()) == ["late", "new"]
