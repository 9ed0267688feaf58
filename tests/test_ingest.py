"""End-to-end loads over small landing folders the tests write: batch and stream, full and
incremental, a failing write, an interrupted run, reruns and archiving."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import types as T

import ingestkit.operators.loads as loads
from ingestkit.operators.archive import archive_stamp, ARCHIVE_RULES
from ingestkit.plans.ingest import ingest, ingest_all
from ingestkit.spec import ConfigError, DatasetSpec
from ingestkit.streaming.file_stream import micro_batch_report
from ingestkit.tables import create_target_table, read_target

T1 = dt.datetime(2024, 9, 26, 17, 0, tzinfo=dt.timezone.utc)
T2 = T1 + dt.timedelta(days=1)
T3 = T1 + dt.timedelta(days=2)

SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("v", T.StringType()),
        T.StructField("env", T.StringType()),
        T.StructField("dw_load_dttm", T.TimestampType()),
        T.StructField("dlk_created_by", T.StringType()),
        T.StructField("dlk_created_time", T.TimestampType()),
        T.StructField("dlk_updated_by", T.StringType()),
        T.StructField("dlk_updated_time", T.TimestampType()),
    ]
)


class Landing:
    """A scratch landing zone with a target table and an audit table of unique names."""

    def __init__(self, spark, scratch, fmt="csv", load_type="full_load", processing="structured_api"):
        self.spark = spark
        self.root = f"{scratch}/store"
        self.state = f"{scratch}/state"
        tag = uuid.uuid4().hex[:8]
        self.table = f"t_{tag}.target"
        self.audit = f"t_{tag}.audit"
        create_target_table(spark, self.table, SCHEMA, f"{scratch}/warehouse/target")
        self.spec = DatasetSpec(
            dataset_name="ds", file_format=fmt, load_type=load_type, processing_type=processing,
            source_loc="/landing/ds/", archive_loc="/archive/ds/", target_table=self.table,
            created_by="maker", updated_by="fixer", sp_user="svc",
        )
        self._mtime = 1_700_000_000

    def land(self, name: str, lines: list[str]) -> str:
        path = f"{self.root}/landing/ds/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write("".join(line + "\n" for line in lines))
        self._mtime += 60
        os.utime(path, (self._mtime, self._mtime))
        return path

    def run(self, clock=T1, **kw):
        return ingest(self.spark, self.spec, storage_root=self.root, state_root=self.state,
                      audit_table=self.audit, clock=lambda: clock, **kw).first()

    def rows(self):
        return sorted((r.id, r.v) for r in read_target(self.spark, self.table).collect())

    def landed(self):
        return sorted(os.listdir(f"{self.root}/landing/ds"))

    def archived(self):
        out = []
        for base, _, names in os.walk(f"{self.root}/archive/ds"):
            out += names
        return sorted(out)


def test_full_load_replaces_rows_and_archives(spark, scratch):
    z = Landing(spark, scratch)
    z.land("a.csv", ["1,a", "2,b"])
    z.land("notes.md", ["not data"])
    first = z.run(T1)
    assert (first.execution_status, first.source_count, first.target_count, first.processed_count) == ("success", 2, 2, 2)
    assert first.processed_file == "a.csv"
    assert z.landed() == ["notes.md"] and z.archived() == ["a.csv"]
    stamp = archive_stamp(T1, ARCHIVE_RULES["csv"])
    assert os.path.exists(f"{z.root}/archive/ds/{stamp}/a.csv")
    z.land("b.csv", ["3,c"])
    second = z.run(T2)
    assert z.rows() == [(3, "c")]
    assert (second.source_count, second.target_count, second.processed_count) == (1, 1, 1)
    stamped = read_target(spark, z.table).select("env", "dlk_created_by", "dlk_updated_by", "dw_load_dttm").distinct().collect()
    assert len(stamped) == 1 and stamped[0].env == "svc"


def test_incremental_keeps_duplicates_and_rerun_adds_nothing(spark, scratch):
    z = Landing(spark, scratch, load_type="incremental_load")
    z.land("a.csv", ["1,a", "1,a"])
    z.run(T1)
    z.land("b.csv", ["2,b"])
    z.run(T2)
    again = z.run(T3)
    assert z.rows() == [(1, "a"), (1, "a"), (2, "b")]
    assert (again.execution_status, again.source_count, again.processed_count) == ("success", 0, 0)
    audit = spark.table(z.audit).orderBy("start_time").collect()
    assert [r.target_count for r in audit] == [2, 3, 3]


def test_failed_write_is_audited_raises_and_archives_nothing(spark, scratch):
    z = Landing(spark, scratch, load_type="incremental_load")
    z.land("a.csv", ["1,a"])
    z.run(T1)
    z.land("b.csv", ["2,b", "3,c"])
    blocker = f"{scratch}/blocker"
    with open(blocker, "w") as fh:
        fh.write("a file where the table folder should be\n")
    spark.sql(f"ALTER TABLE {z.table} SET LOCATION '{blocker}/table'")
    with pytest.raises(Exception):
        z.run(T2)
    failure = spark.table(z.audit).where("execution_status = 'failure'").collect()
    assert len(failure) == 1
    assert (failure[0].source_count, failure[0].target_count, failure[0].processed_count) == (2, 1, 0)
    assert z.landed() == ["b.csv"]
    assert z.rows() == [(1, "a")]


def test_interrupted_run_resumes_under_the_same_load(spark, scratch, monkeypatch):
    z = Landing(spark, scratch, fmt="csv", load_type="incremental_load")
    z.land("a.csv", ["1,a", "2,b"])

    def stop(*args, **kwargs):
        raise KeyboardInterrupt("stopped before archiving")

    monkeypatch.setattr(loads, "archive", stop)
    with pytest.raises(KeyboardInterrupt):
        z.run(T1)
    monkeypatch.undo()
    row = z.run(T2)
    assert z.rows() == [(1, "a"), (2, "b")]
    assert row.execution_status == "success" and z.archived() == ["a.csv"]
    assert spark.table(z.audit).count() == 1


def test_unknown_processing_type_is_rejected_before_reading(spark, scratch):
    z = Landing(spark, scratch, processing="batch_api")
    z.land("a.csv", ["1,a"])
    with pytest.raises(ConfigError):
        z.run(T1)
    assert z.landed() == ["a.csv"] and z.rows() == []
    assert spark.table(z.audit).first().execution_status == "failure"


@pytest.mark.parametrize("max_files", [1, 2, 10])
def test_discovery_is_independent_of_batch_size(spark, scratch, max_files):
    z = Landing(spark, f"{scratch}/{max_files}", load_type="incremental_load", processing="auto_loader")
    z.land("a.csv", ["1,a"])
    z.land("b.csv", ["2,b", "3,c"])
    z.run(T1, max_files=max_files)
    z.land("c.csv", ["4,d"])
    z.run(T2, max_files=max_files)
    rerun = z.run(T3, max_files=max_files)
    assert z.rows() == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]
    assert rerun.source_count == 0
    stamps = read_target(spark, z.table).groupBy("dw_load_dttm").count().collect()
    assert sorted(r["count"] for r in stamps) == [1, 3]
    report = micro_batch_report(spark, z.spec, f"{z.state}/ds").orderBy("batch_no").collect()
    assert report[-1].running_rows == 4
    assert sum(r.files for r in report) == 3
    assert z.archived() == ["a.csv", "b.csv", "c.csv"]


def test_stream_full_reload_forgets_seen_files(spark, scratch):
    z = Landing(spark, scratch, load_type="full_load", processing="structured_streaming")
    z.land("a.csv", ["1,a"])
    z.run(T1)
    z.land("a.csv", ["1,a"])
    z.land("b.csv", ["2,b"])
    z.run(T2)
    assert z.rows() == [(1, "a"), (2, "b")]
    assert {r.dw_load_dttm.replace(tzinfo=None) for r in read_target(spark, z.table).collect()} == {T2.replace(tzinfo=None)}


def test_ingest_all_audits_the_rejected_dataset_and_goes_on(spark, scratch):
    good = Landing(spark, f"{scratch}/good")
    good.land("a.csv", ["1,a"])
    bad = DatasetSpec(
        dataset_name="bad", file_format="json", load_type="incremental", processing_type="batch_api",
        source_loc="/landing/bad/", archive_loc="/archive/bad/", target_table="nowhere.table",
        created_by="maker", updated_by="fixer", sp_user="svc",
    )
    out = ingest_all(spark, [bad, good.spec], storage_root=good.root, state_root=good.state,
                     audit_table=good.audit, clock=lambda: T1)
    assert [r.dataset_name for r in out.collect()] == ["bad", "ds"]
    statuses = {r.dataset_name: r.execution_status for r in spark.table(good.audit).collect()}
    assert statuses == {"bad": "failure", "ds": "success"}


def test_quarantine_keeps_bad_lines_out_of_the_target(spark, scratch):
    z = Landing(spark, scratch)
    z.land("a.csv", ["1,a", "x,b", "3", "4,d,extra", '5,"q,uoted"'])
    side = f"q_{uuid.uuid4().hex[:8]}.rejects"
    row = z.run(T1, quarantine_table=side)
    assert z.rows() == [(1, "a"), (5, "q,uoted")]
    bad = sorted((r.line_no, r.reason) for r in read_target(spark, side).collect())
    assert bad == [(2, "type:id"), (3, "field_count"), (4, "field_count")]
    assert (row.execution_status, row.source_count, row.target_count) == ("success", 5, 2)
    assert z.archived() == ["a.csv"]


def test_replayed_micro_batch_adds_no_rows(spark, scratch, monkeypatch):
    z = Landing(spark, scratch, load_type="incremental_load", processing="structured_streaming")
    z.land("a.csv", ["1,a", "2,b"])

    def crash(*args, **kwargs):
        raise KeyboardInterrupt("the process died after the micro-batch committed")

    monkeypatch.setattr(loads, "archive", crash)
    with pytest.raises(KeyboardInterrupt):
        z.run(T1)
    monkeypatch.undo()
    # forget that micro-batch 0 committed, as if the process had died before the commit
    commits = f"{z.state}/ds/checkpoints/gen-000000/commits"
    for name in os.listdir(commits):
        os.remove(os.path.join(commits, name))
    row = z.run(T2)
    assert z.rows() == [(1, "a"), (2, "b")]
    assert row.execution_status == "success" and z.archived() == ["a.csv"]


def test_rewriting_the_same_load_id_is_idempotent(spark, scratch):
    from ingestkit.operators.writes import write_batch

    z = Landing(spark, scratch)
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    write_batch(batch, z.table, "load-1", replace_all=False)
    write_batch(batch, z.table, "load-1", replace_all=False)
    assert z.rows() == [(1, "a"), (2, "b")]


def test_stream_runs_archive_empty_files_too(spark, scratch):
    z = Landing(spark, scratch, load_type="incremental_load", processing="structured_streaming")
    z.land("a.csv", ["1,a"])
    open(f"{z.root}/landing/ds/empty.csv", "w").close()
    row = z.run(T1)
    assert row.execution_status == "success"
    assert z.archived() == ["a.csv", "empty.csv"] and z.landed() == []
    assert row.processed_file == "a.csv, empty.csv"


def land_parquet(z: Landing, name: str, rows) -> None:
    import pyarrow as pa
    import pyarrow.parquet as pq

    path = f"{z.root}/landing/ds/{name}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.table({"v": [r[1] for r in rows], "id": pa.array([r[0] for r in rows], pa.int32())}), path)
    z._mtime += 60
    os.utime(path, (z._mtime, z._mtime))


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
@pytest.mark.parametrize("processing", ["structured_api", "structured_streaming", "auto_loader"])
@pytest.mark.parametrize("load_type", ["full_load", "incremental_load"])
def test_every_format_path_and_load_type(spark, scratch, fmt, processing, load_type):
    z = Landing(spark, scratch, fmt=fmt, load_type=load_type, processing=processing)

    def deliver(name, rows):
        if fmt == "csv":
            z.land(name + ".csv", [f"{i},{v}" for i, v in rows])
        else:
            land_parquet(z, name + ".parquet", rows)

    first, second = [(1, "a"), (2, "b")], [(3, "c")]
    deliver("d1", first)
    assert z.run(T1).execution_status == "success"
    assert z.rows() == first
    rerun = z.run(T2)
    assert rerun.execution_status == "success" and rerun.source_count == 0
    assert z.rows() == first
    deliver("d2", second)
    assert z.run(T3).execution_status == "success"
    assert z.rows() == (second if load_type == "full_load" else first + second)
    assert z.landed() == []


def test_single_file_source_loads_and_archives_with_its_stamp(spark, scratch):
    import gzip

    z = Landing(spark, scratch)
    z.spec = z.spec.with_options(source_loc="/landing/ds/only.csv.gz")
    os.makedirs(f"{z.root}/landing/ds", exist_ok=True)
    with open(f"{z.root}/landing/ds/only.csv.gz", "wb") as fh:
        fh.write(gzip.compress(b"1,a\n2,b\n"))
    z.land("other.csv", ["9,z"])
    row = z.run(T1)
    assert row.execution_status == "success" and row.processed_file == "only.csv.gz"
    assert z.rows() == [(1, "a"), (2, "b")]
    assert z.landed() == ["other.csv"]
    assert os.path.exists(f"{z.root}/archive/ds/only_20240926170000.csv.gz")


def test_stream_into_a_target_without_columns_infers_and_keeps_the_schema(spark, scratch):
    from ingestkit.functions.columns import LINEAGE_COLUMNS

    lineage_only = T.StructType([f for f in SCHEMA.fields if f.name in LINEAGE_COLUMNS])
    z = Landing(spark, scratch, fmt="parquet", load_type="incremental_load", processing="auto_loader")
    spark.sql(f"DROP TABLE {z.table}")
    create_target_table(spark, z.table, lineage_only, f"{scratch}/warehouse/bare")
    land_parquet(z, "a.parquet", [(1, "a"), (2, "b")])
    z.run(T1)
    stored = open(f"{z.state}/ds/checkpoints/_schema.json").read()
    land_parquet(z, "b.parquet", [(3, "c")])
    z.run(T2)
    assert open(f"{z.state}/ds/checkpoints/_schema.json").read() == stored
    assert sorted((r.id, r.v) for r in read_target(spark, z.table).collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_stream_reload_can_keep_existing_rows(spark, scratch):
    z = Landing(spark, scratch, load_type="full_load", processing="structured_streaming")
    z.land("a.csv", ["1,a"])
    z.run(T1)
    z.land("a.csv", ["1,a"])
    row = z.run(T2, keep_existing=True)
    assert row.execution_status == "success"
    assert z.rows() == [(1, "a"), (1, "a")]
