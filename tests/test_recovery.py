"""Rewriting, undoing and rebuilding targets, also after a stop midway.

File contents are made up for the tests.
"""

from __future__ import annotations

import os

import pytest

import ingestkit.operators.rewrites as rewrites
from ingestkit.operators.plain_tables import data_files
from ingestkit.plans import recovery
from ingestkit.tables import create_target_table
from test_ingest import SCHEMA, T1, T2, T3, Landing
from test_plain_tables import PlainLanding, stop_at_save


@pytest.fixture(params=[Landing, PlainLanding])
def z(request, spark, scratch):
    z = request.param(spark, scratch, load_type="incremental_load")
    for i, clock in enumerate((T1, T2, T3)):
        z.land(f"{i}.csv", [f"{i},a", "7,gone", "8,b", "8,b"] if i < 2 else ["9,c", ",null"])
        z.run(clock)
    return z


def stop_after(monkeypatch, n):
    """Let ``n`` changes of the catalog happen, then stop."""
    real, left = rewrites.quote_name, [n]

    def count(name):
        left[0] -= 1
        if left[0] < 0:
            raise KeyboardInterrupt
        return real(name)

    monkeypatch.setattr(rewrites, "quote_name", count)


def test_erased_rows_are_gone_and_others_stay(spark, z):
    before = z.spark.table(z.table).select("id", "v").collect()
    values = spark.createDataFrame([(7,), (9,), (55,), (None,)], "id int")
    report = rewrites.erase_rows(spark, z.table, "id", values, z.state)
    assert sorted(map(tuple, report.collect())) == [(7, 2), (9, 1)]
    left = sorted(((r["id"], r["v"]) for r in before if r["id"] not in (7, 9)), key=str)
    assert sorted(((r["id"], r["v"]) for r in spark.table(z.table).collect()), key=str) == left
    assert rewrites.erase_rows(spark, z.table, "id", values, z.state).count() == 0


def test_an_erasure_stopped_midway_is_finished_by_the_next(spark, scratch, monkeypatch):
    z = Landing(spark, scratch, load_type="incremental_load")
    for name, clock in (("a.csv", T1), ("b.csv", T2)):
        z.land(name, ["1,x", "2,y"])
        z.run(clock)
    values = spark.createDataFrame([(1,)], "id int")
    with monkeypatch.context() as m:
        stop_after(m, 1)
        with pytest.raises(KeyboardInterrupt):
            rewrites.erase_rows(spark, z.table, "id", values)
    spark.catalog.refreshTable(z.table)
    assert z.rows() == [(1, "x"), (2, "y"), (2, "y")]
    assert rewrites.erase_rows(spark, z.table, "id", values).first()["rows_removed"] == 1
    assert z.rows() == [(2, "y"), (2, "y")]


@pytest.mark.parametrize("partitioned", [True, False])
def test_compaction_keeps_all_rows_in_fewer_files(spark, scratch, monkeypatch, partitioned):
    name = f"t_{os.path.basename(scratch).replace('-', '_')}.small"
    create_target_table(spark, name, SCHEMA, f"{scratch}/small", load_partitioned=partitioned)
    from ingestkit.operators.writes import write_batch

    for load in ("a", "b"):
        rows = spark.range(50).selectExpr("int(id % 9) id", f"'{load}' v").repartition(6)
        write_batch(rows, name, load, replace_all=False)
    before = sorted(map(tuple, spark.table(name).collect()), key=str)
    files = len(data_files(spark.table(name)))
    if partitioned:
        with monkeypatch.context() as m:
            stop_after(m, 1)
            with pytest.raises(KeyboardInterrupt):
                rewrites.compact_table(spark, name)
        spark.catalog.refreshTable(name)
        assert sorted(map(tuple, spark.table(name).collect()), key=str) == before
    assert rewrites.compact_table(spark, name, state_root=f"{scratch}/state") > 0
    after = spark.table(name)
    assert len(data_files(after)) == (2 if partitioned else 1) < files
    assert sorted(map(tuple, after.collect()), key=str) == before
    assert rewrites.compact_table(spark, name, state_root=f"{scratch}/state") == 0


def test_a_plain_table_with_an_unfinished_load_is_not_rewritten(spark, scratch, monkeypatch):
    z = PlainLanding(spark, scratch, load_type="incremental_load")
    z.land("a.csv", ["1,a"])
    with monkeypatch.context() as m:
        stop_at_save(m, "/written")
        with pytest.raises(KeyboardInterrupt):
            z.run(T1)
    with pytest.raises(ValueError, match="unfinished"):
        rewrites.compact_table(spark, z.table, state_root=z.state)


def test_an_undone_load_gives_back_its_files(spark, z, monkeypatch):
    runs = recovery.batch_runs(spark, z.spec, z.state)
    before = sorted(((r["id"], r["v"]) for r in spark.table(z.table).collect()), key=str)
    real = recovery.move_files
    with monkeypatch.context() as m:
        m.setattr(recovery, "move_files", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            recovery.undo_load(spark, z.spec, runs[1], z.state)
    assert recovery.move_files is real and z.landed() == []
    for _ in range(2):
        recovery.undo_load(spark, z.spec, runs[1], z.state)
        left = sorted(((r["id"], r["v"]) for r in spark.table(z.table).collect()), key=str)
        want = list(before)
        for row in [(1, "a"), (7, "gone"), (8, "b"), (8, "b")]:
            want.remove(row)
        assert left == want and z.landed() == ["1.csv"]
    z.run(T3.replace(hour=19))
    assert sorted(((r["id"], r["v"]) for r in spark.table(z.table).collect()), key=str) == before
    recovery.undo_load(spark, z.spec, runs[1], z.state)
    assert z.landed() == []
    assert spark.table(z.table).count() == len(before)


def test_a_lost_target_is_rebuilt_with_its_first_lineage(spark, scratch):
    z = Landing(spark, scratch, load_type="incremental_load")
    for name, clock in (("a b+c.csv", T1), ("b.csv", T2)):
        z.land(name, [f"1,{name}", "1,x"])
        z.run(clock)
    before = sorted(map(tuple, spark.table(z.table).drop("_load_id").collect()))
    stamp = next(iter(sorted(os.listdir(f"{z.root}/archive/ds"))))
    with open(f"{z.root}/archive/ds/{stamp}/other.csv", "w") as other:
        other.write("5,of another dataset\n")
    z.land("c.csv", ["6,not loaded yet"])
    recovery.detach_partitions(spark, z.table, keep=set())
    for _ in range(2):
        recovery.rebuild_target(spark, z.spec, z.audit, z.root)
        assert sorted(map(tuple, spark.table(z.table).drop("_load_id").collect())) == before
    assert z.archived() == ["a b+c.csv", "b.csv", "other.csv"]
