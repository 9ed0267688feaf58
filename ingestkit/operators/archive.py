"""Archiving: move exactly the files a load read to a timestamped archive folder.

The move list is planned from the load's saved manifest (never from a fresh listing, so a file that
lands during the run stays put), written to the run's state folder, and only then executed.  The
moves run on the executors, one task per slice of the list, and each move is idempotent: a file
already at its destination and gone from the landing folder counts as moved, so an interrupted
archive finishes on the next attempt without duplicating anything.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.spec import DatasetSpec
from ingestkit.storage import path_exists
from ingestkit.taskfs import task_filesystem


@dataclass(frozen=True)
class ArchiveRule:
    """How one format names its archive folder: a stamp pattern in a time zone."""

    stamp_pattern: str
    time_zone: str


# Archive stamp per format: CSV loads stamp in UTC, Parquet loads in US Central time.
ARCHIVE_RULES = {
    "csv": ArchiveRule("yyyyMMddHHmmss", "UTC"),
    "parquet": ArchiveRule("MMddyyyyHHmmss", "US/Central"),
}

_PATTERN_PARTS = (("yyyy", "%Y"), ("MM", "%m"), ("dd", "%d"), ("HH", "%H"), ("mm", "%M"), ("ss", "%S"))


def archive_stamp(now: datetime, rule: ArchiveRule) -> str:
    fmt = rule.stamp_pattern
    for java, py in _PATTERN_PARTS:
        fmt = fmt.replace(java, py)
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    return now.astimezone(ZoneInfo(rule.time_zone)).strftime(fmt)


def _split_suffix(name: str, suffixes: tuple[str, ...]) -> tuple[str, str]:
    for s in sorted(suffixes, key=len, reverse=True):
        if name.endswith(s):
            return name[: -len(s)], s
    stem, dot, ext = name.rpartition(".")
    return (stem, dot + ext) if dot else (name, "")


def archive_destinations(
    files: DataFrame,
    spec: DatasetSpec,
    now: datetime,
    storage_root: str = "",
    rule: ArchiveRule | None = None,
) -> DataFrame:
    """Plan the archive move of each file of a manifest (folder, name, path, ...).

    A folder's files go to ``archive_loc + stamp + '/' + name``; a single-file source goes to
    ``archive_loc + stem + '_' + stamp + suffix``, keeping a whole ``.csv.gz`` suffix.
    """
    rule = rule or ARCHIVE_RULES[spec.file_format]
    stamp = archive_stamp(now, rule)
    if spec.is_single_file:
        name = spec.source_loc.rstrip("/").rsplit("/", 1)[-1]
        stem, suffix = _split_suffix(name, spec.data_suffixes)
        destination = F.lit(f"{spec.archive_loc}{stem}_{stamp}{suffix}")
    else:
        destination = F.concat(F.lit(f"{spec.archive_loc}{stamp}/"), F.col("name"))
    root = storage_root.rstrip("/")
    physical = (lambda c: F.concat(F.lit(root), c)) if root else (lambda c: c)
    return files.select(
        F.col("path").alias("source"),
        destination.alias("destination"),
        physical(F.col("path")).alias("source_file"),
        physical(destination).alias("destination_file"),
    )


MOVE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType(), False),
        T.StructField("destination", T.StringType(), False),
        T.StructField("moved", T.BooleanType(), False),
    ]
)


def _same_content(fs, first: str, second: str, chunk: int = 1 << 20) -> bool:
    with fs.open_input_stream(first) as a, fs.open_input_stream(second) as b:
        while True:
            x, y = a.read(chunk), b.read(chunk)
            if x != y:
                return False
            if not x:
                return True


def _move_partition(batches):
    import pandas as pd
    import pyarrow.fs as pafs

    for pdf in batches:
        moved = []
        for src, dst in zip(pdf["source_file"], pdf["destination_file"]):
            fs, s = task_filesystem(src)
            _, d = task_filesystem(dst)
            s_info, d_info = fs.get_file_info([s, d])
            missing = pafs.FileType.NotFound
            if s_info.type != missing and d_info.type == missing:
                fs.create_dir(d.rsplit("/", 1)[0], recursive=True)
                fs.move(s, d)
                moved.append(True)
            elif s_info.type == missing and d_info.type != missing:
                moved.append(True)
            elif s_info.type != missing and d_info.type != missing:
                if s_info.size != d_info.size or not _same_content(fs, s, d):
                    raise OSError(f"archive destination {dst} exists with other content")
                fs.move(s, d)
                moved.append(True)
            else:
                moved.append(False)
        yield pd.DataFrame(
            {"source": pdf["source"], "destination": pdf["destination"], "moved": moved}
        )


def move_files(spark: SparkSession, plan_location: str) -> DataFrame:
    """Execute a saved move plan on the executors; one row per file with ``moved``.

    Re-running the same plan is safe: completed moves report ``moved = true`` again.
    """
    plan = spark.read.parquet(plan_location)
    # spread the list over the executors (moves on object stores are copies and take time),
    # about 16 files per task, never more tasks than the cluster runs at once
    files = plan.count()
    tasks = max(1, min(spark.sparkContext.defaultParallelism, -(-files // 16)))
    return plan.repartition(tasks).mapInPandas(_move_partition, MOVE_SCHEMA)


def archive(
    spark: SparkSession,
    files: DataFrame,
    spec: DatasetSpec,
    now: datetime,
    state_dir: str,
    storage_root: str = "",
) -> DataFrame:
    """Plan, record and execute the archive of ``files``; returns the move report
    (source, destination, moved), stored beside the plan.

    The plan is written to ``state_dir`` first.  A plan already there (from an interrupted
    attempt of the same run) is reused unchanged.  A file that is in neither place is an error: it
    was read, so it must not be taken for archived.
    """
    plan_location = f"{state_dir}/archive_plan"
    report_location = f"{state_dir}/archive_report"
    if not path_exists(spark, plan_location + "/_SUCCESS"):
        plan = archive_destinations(files, spec, now, storage_root)
        plan.write.mode("overwrite").parquet(plan_location)
    move_files(spark, plan_location).write.mode("overwrite").parquet(report_location)
    report = spark.read.parquet(report_location)
    lost = report.where(~F.col("moved")).select("source").take(3)
    if lost:
        raise OSError(f"files to archive are missing: {', '.join(r['source'] for r in lost)}")
    return report
