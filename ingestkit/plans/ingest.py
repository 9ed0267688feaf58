"""The ingestion entry point: validate a dataset, load it on its configured path, audit, archive.

``ingest`` dispatches on the dataset's processing type:

* ``structured_api`` -- a batch load of every data file present (:func:`batch_load`);
* ``structured_streaming`` -- a checkpointed file stream drained in one micro-batch;
* ``auto_loader`` -- the same stream drained in bounded micro-batches.

``full_load`` replaces the target's rows on every path; ``incremental_load`` appends.  Unknown
formats, load types or processing types are rejected (and audited) before anything is read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.operators.counts import Reconciliation
from ingestkit.operators.loads import (
    audit_failure,
    finish_run,
    load_json,
    save_json,
    shape_batch,
    utc_now,
)
from ingestkit.operators.plain_tables import plain_table, point_to
from ingestkit.operators.writes import (
    add_lineage_columns,
    detach_partitions,
    load_partitions,
    partition_rows,
    write_batch,
)
from ingestkit.sources.files import read_csv, read_parquet
from ingestkit.sources.manifest import dataset_manifest
from ingestkit.spec import ConfigError, DatasetSpec
from ingestkit.storage import path_exists, shared_work_dir
from ingestkit.tables import business_schema, count_rows, has_load_partition, table_schema

AUDIT_TABLE = "ops.ingest_audit"


def default_state_root(spark: SparkSession) -> str:
    return f"{shared_work_dir(spark)}/ingestkit-state"


def read_landing(spark: SparkSession, spec: DatasetSpec, files: DataFrame | list) -> DataFrame:
    """Read a manifest's files (a manifest DataFrame or its collected rows) typed by the target's
    business columns."""
    business = business_schema(table_schema(spark, spec.target_table))
    if isinstance(files, DataFrame):
        files = files.select("file_path", "size_bytes").collect()
    listed = sorted(files, key=lambda r: r["file_path"])
    if spec.file_format == "csv":
        paths = [r["file_path"] for r in listed]
        return read_csv(spark, paths, business, spec.dialect)
    # a 0-byte file holds no rows and is not a readable Parquet file
    paths = [r["file_path"] for r in listed if r["size_bytes"] > 0]
    return read_parquet(spark, paths, business)


def count_source(spark: SparkSession, spec: DatasetSpec, storage_root: str = "") -> int:
    """Rows of every data file now in the dataset's landing location, loaded or not."""
    return read_landing(spark, spec, dataset_manifest(spark, spec, storage_root)).count()


def evolve_target(spark: SparkSession, spec: DatasetSpec, files: DataFrame) -> list[str]:
    """Add to the target the columns its Parquet landing files carry and it lacks (schema
    evolution).  The files' schema is the union of their footers."""
    from ingestkit.functions.columns import HISTORY_COLUMNS, LINEAGE_COLUMNS
    from ingestkit.operators.writes import evolve_schema
    from ingestkit.sources.files import infer_parquet_schema

    listed = files.select("file_path", "size_bytes").collect()
    paths = [r["file_path"] for r in listed if r["size_bytes"] > 0]
    if not paths or spec.file_format != "parquet":
        return []
    incoming = infer_parquet_schema(spark, paths)
    skip = set(LINEAGE_COLUMNS) | set(HISTORY_COLUMNS)
    from pyspark.sql import types as T

    extra = T.StructType([f for f in incoming.fields if f.name not in skip])
    return evolve_schema(spark, spec.target_table, extra)


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def quarantine_landing(
    spark: SparkSession, spec: DatasetSpec, listed: list, table: str, run_id: str
) -> tuple[DataFrame, int]:
    """Split the run's CSV lines: bad lines go to ``table`` (under the run's load id), the good
    lines come back typed by the target's business columns, with the number of bad lines.

    Only single-line dialects without a header can be judged line by line.
    """
    from ingestkit.plans.landing_reports import quarantine
    from ingestkit.sources.files import FILE_COLUMN, file_name_of, number_lines, read_lines, type_text_columns
    from ingestkit.tables import create_target_table, table_exists

    d = spec.dialect
    if spec.file_format != "csv" or d.multiline or d.header:
        raise ConfigError(f"dataset {spec.dataset_name!r}: quarantine needs single-line CSV without header")
    business = business_schema(table_schema(spark, spec.target_table))
    paths = sorted(r["file_path"] for r in listed)
    lines = read_lines(spark, paths)
    checked = quarantine(lines, business, d.delimiter, d.quote, d.escape)
    if not table_exists(spark, table):
        location = f"{shared_work_dir(spark)}/ingestkit-quarantine/{table}"
        create_target_table(spark, table, QUARANTINE_SCHEMA, location)
    folder = spec.source_loc.rsplit("/", 1)[0] + "/"
    bad = number_lines(checked.where(F.col("reason").isNotNull()), lines).select(
        F.concat(F.lit(folder), file_name_of(F.col(FILE_COLUMN))).alias("path"), "line_no", "line", "reason"
    )
    observed = Observation(f"rejected_{uuid.uuid4().hex}")
    write_batch(bad.observe(observed, F.count(F.lit(1)).alias("rows")), table, run_id, replace_all=False)
    rejected = int(observed.get["rows"])
    ddl = ", ".join(f"`{f.name}` STRING" for f in business.fields)
    options = {"sep": d.delimiter, "quote": d.quote, "escape": d.escape, "mode": "PERMISSIVE"}
    text = F.regexp_replace("line", "\r$", "")
    parsed = checked.where(F.col("reason").isNull()).select(F.from_csv(text, ddl, options).alias("_r"))
    good = type_text_columns(parsed.select("_r.*"), business)
    return good, rejected


def pending_run(spark: SparkSession, state_dir: str) -> str | None:
    """The dataset's latest batch run if it did not finish.  Its id is kept in one small file, so a
    start costs the same however many runs there have been."""
    latest = load_json(spark, f"{state_dir}/latest_run.json")
    if latest is None or path_exists(spark, f"{state_dir}/runs/{latest['run_id']}/done"):
        return None
    return latest["run_id"]


def batch_load(
    spark: SparkSession,
    spec: DatasetSpec,
    *,
    storage_root: str,
    state_dir: str,
    audit_table: str,
    clock: Callable[[], datetime],
    evolve: bool = False,
    quarantine_table: str | None = None,
) -> DataFrame:
    """Load every data file present in one batch run and return the run's audit row.

    The manifest is saved before the write.  A run interrupted after that point is finished by the
    next call under the same load id.  If its write had completed, its files are archived; if not,
    the folder is listed again, so files replaced, removed or landed since are treated as they are
    now, and the partition is rewritten.

    The rows of a run are counted by themselves.  If they are not those of the source, they are taken
    out again and a full load leaves the earlier rows in place.
    """
    start = clock()
    runs_dir = f"{state_dir}/runs"
    run_id = pending_run(spark, state_dir)
    resumed = run_id is not None
    if not resumed:
        run_id = f"{start:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        save_json(spark, f"{state_dir}/latest_run.json", {"run_id": run_id})
    run_dir = f"{runs_dir}/{run_id}"
    written = load_json(spark, f"{run_dir}/written") if resumed else None
    listing = written.get("manifest", "manifest") if written else "manifest"
    if written is None:
        if resumed:
            listing = f"manifest-{uuid.uuid4().hex[:12]}"
        dataset_manifest(spark, spec, storage_root).write.parquet(f"{run_dir}/{listing}")
    files = spark.read.parquet(f"{run_dir}/{listing}")
    # the reader needs the paths on Spark's driver anyway; one collect serves every later step
    listed = files.select("name", "file_path", "size_bytes").collect()
    names_text = ", ".join(sorted(r["name"] for r in listed)) or None
    target = spec.target_table
    replaces = spec.load_type == "full_load"

    if written is not None:
        # the write finished before the interruption: reconcile and archive only
        now = datetime.fromisoformat(written["now"])
        counts = Reconciliation(
            source=written["source"], before=written["before"], after=count_rows(spark, target),
            replaces=replaces, rejected=written.get("rejected", 0),
            replaced=written.get("replaced", 0), complete=written.get("complete", True),
        )
    else:
        now = start
        if evolve:
            evolve_target(spark, spec, files)
        before = count_rows(spark, target)
        rejected = 0
        if not listed:
            # nothing landed: leave the target alone and record an empty, balanced run
            counts = Reconciliation(source=0, before=before, after=before, replaces=False)
        else:
            if quarantine_table:
                good, rejected = quarantine_landing(spark, spec, listed, quarantine_table, run_id)
            else:
                good = read_landing(spark, spec, listed)
            batch = shape_batch(good, spec, now)
            add_lineage_columns(target, batch)
            own_partition = has_load_partition(spark, target)
            plain = plain_table(spark, target)
            complete = True
            # rows an interrupted attempt of this run already stored are replaced, not added
            replaced = partition_rows(spark, target, run_id)
            observed = Observation(f"source_{uuid.uuid4().hex}")
            batch = batch.observe(observed, F.count(F.lit(1)).alias("rows"))
            try:
                write_batch(batch, target, run_id, replace_all=replaces and not own_partition)
            except Exception as error:
                source = read_landing(spark, spec, listed).count()
                error.audit_row = audit_failure(
                    spark, spec, audit_table=audit_table, start=start, end=clock(),
                    source=source, before=before, after=count_rows(spark, target),
                    processed_file=names_text,
                )
                raise
            source = int(observed.get["rows"]) + rejected
            if plain and replaces:
                complete = count_rows(spark, target) == source - rejected
                if not complete:
                    point_to(spark, target, plain.location)
            elif own_partition or plain:
                complete = partition_rows(spark, target, run_id) == source - rejected
                if not complete:
                    detach_partitions(spark, target, keep=set(load_partitions(spark, target)) - {run_id})
                elif replaces:
                    detach_partitions(spark, target, keep={run_id})
            save_json(
                spark, f"{run_dir}/written",
                {"run_id": run_id, "now": now.isoformat(), "source": source, "before": before,
                 "rejected": rejected, "replaced": replaced, "manifest": listing, "complete": complete},
            )
            counts = Reconciliation(
                source=source, before=before, after=count_rows(spark, target), replaces=replaces,
                rejected=rejected, replaced=replaced, complete=complete,
            )
    row = finish_run(
        spark, spec, files=files, counts=counts, start=start, end=clock(), now=now,
        run_dir=run_dir, audit_table=audit_table, storage_root=storage_root,
        processed_file=names_text,
    )
    save_json(spark, f"{run_dir}/done", {"run_id": run_id})
    return row


def ingest(
    spark: SparkSession,
    spec: DatasetSpec,
    *,
    storage_root: str = "",
    state_root: str | None = None,
    audit_table: str = AUDIT_TABLE,
    clock: Callable[[], datetime] = utc_now,
    max_files: int | None = None,
    evolve_schema: bool = False,
    quarantine_table: str | None = None,
    keep_existing: bool = False,
) -> DataFrame:
    """Run one dataset on its configured path and return its audit row.

    ``storage_root`` prefixes the spec's logical landing and archive locations.  ``state_root``
    holds manifests, checkpoints and move plans (default: under ``spark.checkpoint.dir``).
    ``max_files`` bounds the files per micro-batch of a discovery load (1,000 unless given).  With
    ``evolve_schema`` the target first gets the columns its Parquet files carry and it lacks.  With
    ``quarantine_table`` a batch load of single-line CSV writes lines that do not fit the target
    (wrong field count, or a value that does not type) to that table with the reason, and loads
    only the good lines.  With ``keep_existing`` a streaming full load appends the reloaded rows
    to the target's rows instead of replacing them.  An option that the dataset's path does not
    have is an error, so that it cannot be ignored.
    """
    start = clock()
    if spec.problems():
        rejected = audit_failure(spark, spec, audit_table=audit_table, start=start, end=None)
        try:
            spec.validate()
        except ConfigError as error:
            error.audit_row = rejected
            raise
    state_dir = f"{state_root or default_state_root(spark)}/{spec.dataset_name}"
    batch = spec.processing_type == "structured_api"
    try:
        if quarantine_table and not batch:
            raise ConfigError(f"dataset {spec.dataset_name!r}: only batch loads can quarantine lines")
        if keep_existing and batch and spec.load_type == "full_load":
            raise ConfigError(f"dataset {spec.dataset_name!r}: a batch full load replaces existing rows")
        if batch:
            return batch_load(
                spark, spec, storage_root=storage_root, state_dir=state_dir,
                audit_table=audit_table, clock=clock, evolve=evolve_schema,
                quarantine_table=quarantine_table,
            )
        from ingestkit.streaming.file_stream import stream_load

        if evolve_schema:
            evolve_target(spark, spec, dataset_manifest(spark, spec, storage_root))
        files_per_batch = max_files if spec.processing_type == "auto_loader" else None
        if spec.processing_type == "auto_loader" and files_per_batch is None:
            files_per_batch = 1000
        return stream_load(
            spark, spec, storage_root=storage_root, state_dir=state_dir, audit_table=audit_table,
            clock=clock, max_files=files_per_batch, keep_existing=keep_existing,
        )
    except Exception as error:
        # every failed run leaves an audit row (with no end time, as errored runs are recorded);
        # a failed write has already written its own, with its counts
        if not hasattr(error, "audit_row"):
            error.audit_row = audit_failure(spark, spec, audit_table=audit_table, start=start, end=None)
        raise


def ingest_all(
    spark: SparkSession,
    specs: list[DatasetSpec],
    **options,
) -> DataFrame:
    """Run every dataset in turn; a rejected or failed dataset is audited and the rest go on.

    Returns the audit rows of all runs, in order.
    """
    audit_table = options.get("audit_table", AUDIT_TABLE)
    rows = []
    for spec in specs:
        try:
            rows.append(ingest(spark, spec, **options))
        except Exception as error:
            # a rejected or failed run has audited itself; keep going with the next dataset
            if not hasattr(error, "audit_row"):
                raise
            rows.append(error.audit_row)
    names = [s.dataset_name for s in specs]
    if not rows:
        return spark.table(audit_table).where(F.col("dataset_name").isin(names)).limit(0)
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def select_and_ingest(
    spark: SparkSession,
    specs: dict[str, DatasetSpec],
    dataset_name: str,
    **options,
) -> DataFrame:
    """The configured entry point: pick the named dataset from the config and run it."""
    if dataset_name not in specs:
        raise ConfigError(f"no dataset named {dataset_name!r} in the config")
    return ingest(spark, specs[dataset_name], **options)


__all__ = ["AUDIT_TABLE", "batch_load", "ingest", "ingest_all", "select_and_ingest"]
