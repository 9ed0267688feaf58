"""Config handling and the load rules that guard against silent data loss."""

from __future__ import annotations

import datetime as dt
import os

import pytest

import ingestkit.plans.ingest as ingest_module
from ingestkit.spec import ConfigError, CsvDialect, DatasetSpec, parse_interval
from test_ingest import T1, T2, Landing

ROW = {
    "dataset_name": "d", "file_format": "csv", "load_type": "full_load", "processing_type": "structured_api",
    "source_loc": "/landing/d/", "archive_loc": "/archive/d/", "target_table": "raw.d",
    "header": None, "delimiter": None, "quote": None, "escape_character": None, "multiline": None,
    "trim_columns": None, "primary_key": [" account_no", "region_code "], "created_by": "maker",
    "updated_by": "fixer", "sp_user": "svc", "env": "prod", "time_between_consecutive_runs": "15 minutes",
}


def test_null_csv_options_take_the_defaults():
    spec = DatasetSpec.from_config(ROW)
    assert spec.dialect == CsvDialect(header=False, delimiter=",", quote='"', escape="\\", multiline=False)
    assert spec.primary_key == ("account_no", "region_code")
    assert spec.trim_columns is False


def test_trim_is_a_real_option():
    assert DatasetSpec.from_config({**ROW, "trim_columns": "yes"}).trim_columns is True


@pytest.mark.parametrize("field,value", [("file_format", "json"), ("load_type", "incremental"),
                                         ("processing_type", "batch_api")])
def test_unknown_values_are_rejected(field, value):
    spec = DatasetSpec.from_config({**ROW, field: value})
    assert spec.problems() == [field]
    with pytest.raises(ConfigError):
        spec.validate()


def test_intervals():
    assert parse_interval("15 minutes") == dt.timedelta(minutes=15)
    assert parse_interval("1 hour") == dt.timedelta(hours=1)
    assert parse_interval("7 days") == dt.timedelta(days=7)
    assert parse_interval("weekly") is None and parse_interval(None) is None


def test_counts_that_do_not_balance_archive_nothing(spark, scratch, monkeypatch):
    z = Landing(spark, scratch, load_type="incremental_load")
    z.land("a.csv", ["1,a", "2,b"])
    real = ingest_module.count_rows
    calls = []

    def count_with_a_concurrent_writer(spark_, table):
        calls.append(table)
        n = real(spark_, table)
        # another writer appends a row between the write and the count after
        return n + 1 if len(calls) > 1 else n

    monkeypatch.setattr(ingest_module, "count_rows", count_with_a_concurrent_writer)
    row = z.run(T1)
    assert row.execution_status == "failure"
    assert z.landed() == ["a.csv"] and z.archived() == []


def test_full_load_with_nothing_landed_keeps_the_target(spark, scratch):
    z = Landing(spark, scratch)
    z.land("a.csv", ["1,a"])
    z.run(T1)
    row = z.run(T2)
    assert z.rows() == [(1, "a")]
    assert (row.execution_status, row.source_count, row.target_count) == ("success", 0, 1)


def test_discovery_uses_the_same_dialect_and_keeps_checkpoints_out_of_landing(spark, scratch):
    z = Landing(spark, scratch, load_type="incremental_load", processing="auto_loader")
    z.spec = z.spec.with_options(dialect=CsvDialect(header=True, delimiter="|"))
    z.land("a.csv", ["id|v", "1|a", "2|b"])
    z.run(T1, max_files=1)
    assert z.rows() == [(1, "a"), (2, "b")]
    for base, dirs, files in os.walk(f"{z.root}/landing"):
        assert not any("checkpoint" in d or "commits" in d for d in dirs)
