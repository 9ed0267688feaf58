"""One row per scan from a stream of scan files that repeat some of them.

A correction or a re-sent file may bring a ``scan_uid`` again, and scans may arrive days late.  The
rule looks only at when things were scanned: rows of one ``scan_uid``, each at most 48 hours after
the one before it, are the same scan, and the earliest stands for it.  The stream appends every row
to a checkpointed log, and the rule is applied to the log.  So the result does not depend on the
order in which files arrive or how many a micro-batch holds, no late scan is lost, and the stream
keeps no state in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.streaming.file_stream import MAX_FILE_AGE


def one_row_per_scan(
    scans: DataFrame, key: str = "scan_uid", event_time: str = "scanned_at", bound: str = "48 hours"
) -> DataFrame:
    """The earliest row of every scan (ties: the smallest row).  Rows without a key or a time cannot
    be compared and are all kept."""
    comparable = F.col(key).isNotNull() & F.col(event_time).isNotNull()
    earliest = F.min(F.struct(event_time, *[c for c in scans.columns if c != event_time]))
    picked = (
        scans.where(comparable)
        .groupBy(key, F.session_window(event_time, bound))
        .agg(earliest.alias("_scan"))
        .select(*[F.col(f"_scan.{c}") for c in scans.columns])
    )
    return picked.unionByName(scans.where(~comparable))


def run_scan_dedupe(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    log: str,
    checkpoint: str,
    *,
    max_files: int | None = None,
    bound: str = "48 hours",
) -> DataFrame:
    """Append the unseen Parquet files of ``folder`` to ``log`` (Parquet, checkpointed) and return
    the scans in it, one row each."""
    reader = spark.readStream.schema(schema).options(pathGlobFilter="*.parquet", maxFileAge=MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    query = (
        reader.parquet(folder)
        .writeStream.format("parquet")
        .option("path", log)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return one_row_per_scan(spark.read.schema(schema).parquet(log), bound=bound)
