"""Archive destinations and idempotent moves."""

from __future__ import annotations

import datetime as dt
import os

from ingestkit.operators.archive import ARCHIVE_RULES, archive, archive_destinations, archive_stamp
from ingestkit.sources.manifest import landing_manifest
from ingestkit.spec import DatasetSpec

NOW = dt.datetime(2024, 9, 26, 17, 0, tzinfo=dt.timezone.utc)


def spec(fmt: str, source="/landing/x/", archive_loc="/archive/x/") -> DatasetSpec:
    return DatasetSpec(dataset_name="x", file_format=fmt, load_type="full_load", processing_type="structured_api",
                       source_loc=source, archive_loc=archive_loc, target_table="t")


def touch(path: str, content: bytes = b"data") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(content)


def test_stamps_per_format():
    assert archive_stamp(NOW, ARCHIVE_RULES["parquet"]) == "09262024120000"
    assert archive_stamp(NOW, ARCHIVE_RULES["csv"]) == "20240926170000"


def test_parquet_files_move_under_the_stamp_and_markers_stay(spark, scratch):
    root = f"{scratch}/store"
    for name in ("file1.parquet", "file2.parquet", "_checkpoint", "notes.md"):
        touch(f"{root}/landing/x/{name}")
    files = landing_manifest(spark, "/landing/x/", "parquet", root)
    report = archive(spark, files, spec("parquet"), NOW, f"{scratch}/state", root)
    assert sorted((r.source, r.destination, r.moved) for r in report.collect()) == [
        ("/landing/x/file1.parquet", "/archive/x/09262024120000/file1.parquet", True),
        ("/landing/x/file2.parquet", "/archive/x/09262024120000/file2.parquet", True),
    ]
    assert sorted(os.listdir(f"{root}/landing/x")) == ["_checkpoint", "notes.md"]
    assert open(f"{root}/archive/x/09262024120000/file1.parquet", "rb").read() == b"data"


def test_an_interrupted_archive_finishes_without_duplicates(spark, scratch):
    root = f"{scratch}/store"
    for name in ("a.csv", "b.csv.gz"):
        touch(f"{root}/landing/x/{name}")
    files = landing_manifest(spark, "/landing/x/", "csv", root)
    plan = archive_destinations(files, spec("csv"), NOW, root).collect()
    # one file was moved before the interruption
    first = [p for p in plan if p.source.endswith("a.csv")][0]
    os.makedirs(os.path.dirname(first.destination_file), exist_ok=True)
    os.rename(first.source_file, first.destination_file)
    report = archive(spark, files, spec("csv"), NOW, f"{scratch}/state", root)
    assert all(r.moved for r in report.collect())
    assert os.listdir(f"{root}/landing/x") == []
    assert sorted(os.listdir(f"{root}/archive/x/20240926170000")) == ["a.csv", "b.csv.gz"]


def test_single_file_source_keeps_its_whole_suffix(spark, scratch):
    root = f"{scratch}/store"
    touch(f"{root}/landing/one/a.csv.gz")
    s = spec("csv", source="/landing/one/a.csv.gz", archive_loc="/archive/one/")
    from ingestkit.sources.manifest import single_file_manifest

    files = single_file_manifest(spark, s.source_loc, root)
    plan = archive_destinations(files, s, NOW, root).collect()
    assert [p.destination for p in plan] == ["/archive/one/a_20240926170000.csv.gz"]
