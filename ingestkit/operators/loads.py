"""Steps shared by every load path: shaping a batch, finishing a run, keeping run state.

Run state lives in a state folder per dataset on shared storage (``spark.checkpoint.dir`` by
default).  A batch run saves its manifest there before it writes and a ``done`` marker when it
has been audited; a run with a manifest and no marker is pending and the next run finishes it
under the same load id.  Nothing in the state folder is ever deleted: new checkpoint
generations and new run folders are added instead.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.columns import stamp_lineage, trim_trailing_spaces
from ingestkit.operators.archive import archive
from ingestkit.operators.audit import FAILURE, SUCCESS, RunRecord, append_audit, ensure_audit_table
from ingestkit.operators.counts import Reconciliation
from ingestkit.sources.manifest import processed_file_text
from ingestkit.spec import DatasetSpec
from ingestkit.storage import read_text, write_text


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def shape_batch(df: DataFrame, spec: DatasetSpec, now: datetime) -> DataFrame:
    """Trim when the dataset asks for it, then stamp lineage with the service user and clock."""
    if spec.trim_columns:
        df = trim_trailing_spaces(df)
    return stamp_lineage(df, spec.sp_user, now)


def file_names_text(files: DataFrame) -> str | None:
    """The audit's file-name text for one run's files (sorted names joined by ``', '``)."""
    row = processed_file_text(files.withColumn("_run", F.lit(1)), "_run").first()
    return row["processed_file"] if row else None


def save_json(spark: SparkSession, path: str, doc: dict) -> None:
    write_text(spark, path, json.dumps(doc, default=str, sort_keys=True))


def load_json(spark: SparkSession, path: str) -> dict | None:
    text = read_text(spark, path)
    return json.loads(text) if text else None


def finish_run(
    spark: SparkSession,
    spec: DatasetSpec,
    *,
    files: DataFrame,
    counts: Reconciliation,
    start: datetime,
    end: datetime,
    now: datetime,
    run_dir: str,
    audit_table: str,
    storage_root: str,
    processed_file: str | None = None,
) -> DataFrame:
    """Archive the run's files when its counts balance, then append its audit row.

    ``processed_file`` is the file-name text when the caller already has it; otherwise it is
    computed from ``files``.

    A load whose counts do not balance is audited as a failure and archives nothing, so its
    files load again on the next run.
    """
    status = SUCCESS if counts.balanced else FAILURE
    if counts.balanced:
        archive(spark, files, spec, now, run_dir, storage_root)
    record = RunRecord(
        spec=spec,
        status=status,
        start_time=start,
        end_time=end,
        source_count=counts.source,
        processed_count=counts.processed,
        target_count=counts.after,
        processed_file=processed_file if processed_file is not None else file_names_text(files),
    )
    ensure_audit_table(spark, audit_table)
    return append_audit(spark, audit_table, [record])


def audit_failure(
    spark: SparkSession,
    spec: DatasetSpec,
    *,
    audit_table: str,
    start: datetime,
    end: datetime | None,
    source: int | None = None,
    before: int | None = None,
    after: int | None = None,
    processed_file: str | None = None,
) -> DataFrame:
    """Append a failure row for a run that raised (or was rejected)."""
    processed = abs(after - before) if after is not None and before is not None else None
    record = RunRecord(
        spec=spec,
        status=FAILURE,
        start_time=start,
        end_time=end,
        source_count=source,
        processed_count=processed,
        target_count=after,
        processed_file=processed_file,
    )
    ensure_audit_table(spark, audit_table)
    return append_audit(spark, audit_table, [record])
