"""Loads into tables that another tool made: no load ids, no lineage columns, rows already there.

File contents are made up for the tests.
"""

from __future__ import annotations

import pytest

import ingestkit.operators.plain_tables as plain
import ingestkit.plans.ingest as batch
from test_ingest import T1, T2, T3, Landing


class PlainLanding(Landing):
    def __init__(self, spark, scratch, **kw):
        super().__init__(spark, scratch, **kw)
        self.table += "_plain"
        self.spec = self.spec.with_options(target_table=self.table)
        spark.sql(f"CREATE TABLE {self.table} (id int, v string) USING parquet LOCATION '{scratch}/plain tables'")
        spark.sql(f"INSERT INTO {self.table} VALUES (0, 'old'), (0, 'old')")


OLD = [(0, "old")] * 2


def stop_at_save(monkeypatch, name):
    real = batch.save_json

    def save(spark, path, doc):
        if path.endswith(name):
            raise KeyboardInterrupt
        real(spark, path, doc)

    monkeypatch.setattr(batch, "save_json", save)


@pytest.mark.parametrize("load_type", ["incremental_load", "full_load"])
def test_a_run_stopped_after_its_write_adds_no_row_twice(spark, scratch, monkeypatch, load_type):
    z = PlainLanding(spark, scratch, load_type=load_type)
    z.land("a.csv", ["1,a", "1,a"])
    earlier = OLD if load_type == "incremental_load" else []
    for _ in range(2):
        with monkeypatch.context() as m:
            stop_at_save(m, "/written")
            with pytest.raises(KeyboardInterrupt):
                z.run(T1)
        assert z.rows() == earlier + [(1, "a")] * 2 and z.landed() == ["a.csv"]
    row = z.run(T2)
    assert (row.execution_status, row.source_count) == ("success", 2)
    assert z.rows() == earlier + [(1, "a")] * 2 and z.landed() == []
    z.land("b.csv", ["2,b"])
    z.run(T3)
    assert z.rows() == (earlier + [(1, "a")] * 2 if load_type == "incremental_load" else []) + [(2, "b")]


def test_files_moved_in_part_are_replaced(spark, scratch, monkeypatch):
    z = PlainLanding(spark, scratch, load_type="incremental_load")
    for i in range(4):
        z.land(f"{i}.csv", [f"{i},x"] * 50)
    real = plain._move

    def move_one(spark, moves):
        real(spark, moves[:1])
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(plain, "_move", move_one)
        with pytest.raises(KeyboardInterrupt):
            z.run(T1)
    z.run(T2)
    assert z.rows() == sorted(OLD + [(i, "x") for i in range(4) for _ in range(50)])


@pytest.mark.parametrize("load_type", ["incremental_load", "full_load"])
def test_unbalanced_runs_leave_the_rows_as_they_were(spark, scratch, monkeypatch, load_type):
    z = PlainLanding(spark, scratch, load_type=load_type)
    z.land("a.csv", ["1,a", "2,b"])
    real = batch.write_batch
    with monkeypatch.context() as m:
        m.setattr(batch, "write_batch", lambda df, *a, **k: (df.count(), real(df.limit(1), *a, **k)))
        assert z.run(T1).execution_status == "failure"
    assert z.rows() == OLD and z.landed() == ["a.csv"]
    assert z.run(T2).execution_status == "success"
    assert z.rows() == (OLD if load_type == "incremental_load" else []) + [(1, "a"), (2, "b")]


def test_a_reader_that_began_before_a_full_load_keeps_its_rows(spark, scratch):
    z = PlainLanding(spark, scratch)
    z.land("a.csv", ["1,a"])
    under_way = spark.table(z.table).select("id")
    z.run(T1)
    assert [r[0] for r in under_way.collect()] == [0, 0] and z.rows() == [(1, "a")]


@pytest.mark.parametrize("processing", ["structured_streaming", "auto_loader"])
def test_streams_append_to_plain_tables_and_reload_them(spark, scratch, processing):
    z = PlainLanding(spark, scratch, load_type="incremental_load", processing=processing)
    z.land("a.csv", ["1,a"])
    z.run(T1)
    z.land("b.csv", ["2,b"])
    z.run(T2)
    assert z.rows() == OLD + [(1, "a"), (2, "b")]
    z.spec = z.spec.with_options(load_type="full_load")
    z.land("c.csv", ["3,c"])
    z.run(T3)
    assert z.rows() == [(3, "c")] and z.landed() == []


def test_lineage_columns_are_added_once_after_the_others(spark, scratch):
    z = PlainLanding(spark, scratch, load_type="incremental_load")
    z.land("a.csv", ["1,a"])
    z.run(T1)
    columns = spark.table(z.table).columns
    assert columns == ["id", "v", "env", "dw_load_dttm", "dlk_created_by", "dlk_created_time", "dlk_updated_by", "dlk_updated_time"]
    rows = {(r["v"], r["env"], r["dlk_created_time"] is not None) for r in spark.table(z.table).collect()}
    assert rows == {("old", None, False), ("a", "svc", True)}
    z.land("b.csv", ["2,b"])
    z.run(T2)
    assert spark.table(z.table).columns == columns
