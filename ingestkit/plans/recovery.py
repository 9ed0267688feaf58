"""Taking a load back, and restoring a target from what its loads archived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.columns import LINEAGE_COLUMNS, stamp_lineage, trim_trailing_spaces
from ingestkit.operators.archive import ARCHIVE_RULES, move_files
from ingestkit.operators.loads import load_json, save_json, utc_now
from ingestkit.operators.sizing import join_lookup
from ingestkit.operators.writes import detach_partitions, load_partitions, write_batch
from ingestkit.plans.ingest import AUDIT_TABLE, default_state_root
from ingestkit.sources.files import FILE_COLUMN, file_name_of, read_csv, read_parquet
from ingestkit.spec import DatasetSpec
from ingestkit.storage import join_path, list_folders, list_names, path_exists
from ingestkit.tables import business_schema, table_schema


def batch_runs(spark: SparkSession, spec: DatasetSpec, state_root: str | None = None) -> list[str]:
    """Ids of a dataset's batch runs, oldest first.  An id begins with the run's start in UTC."""
    return list_names(spark, f"{state_root or default_state_root(spark)}/{spec.dataset_name}/runs")


def undo_load(spark: SparkSession, spec: DatasetSpec, run_id: str, state_root: str | None = None) -> None:
    """Undo a batch append: its rows leave the target and its files return to the landing folder, where
    the next load finds them.  Other runs' rows and files stay.

    The rows go first, so a stop in between can double nothing; undoing again finishes it.  An undone
    run stays undone, even if its files were loaded again since.
    """
    run_dir = f"{state_root or default_state_root(spark)}/{spec.dataset_name}/runs/{run_id}"
    if path_exists(spark, f"{run_dir}/undone"):
        return
    if not path_exists(spark, f"{run_dir}/done"):
        raise ValueError(f"run {run_id!r} of dataset {spec.dataset_name!r} has not finished")
    written = load_json(spark, f"{run_dir}/written") or {"source": 0}  # a run without files writes nothing
    if spec.load_type != "incremental_load":
        raise ValueError("a full load replaced the rows before it and cannot be undone")
    target = spec.target_table
    loads = set(load_partitions(spark, target))
    if run_id in loads:
        save_json(spark, f"{run_dir}/undoing", {"run_id": run_id})
        detach_partitions(spark, target, keep=loads - {run_id})
    elif written["source"] > written.get("rejected", 0) and written.get("complete", True) and not path_exists(spark, f"{run_dir}/undoing"):
        raise ValueError(f"the rows of run {run_id!r} can no longer be told apart in {target}")
    if path_exists(spark, f"{run_dir}/archive_plan/_SUCCESS"):
        back = spark.read.parquet(f"{run_dir}/archive_plan").select(
            F.col("destination").alias("source"), F.col("source").alias("destination"),
            F.col("destination_file").alias("source_file"), F.col("source_file").alias("destination_file"),
        )
        back.write.mode("overwrite").parquet(f"{run_dir}/undo_plan")
        lost = move_files(spark, f"{run_dir}/undo_plan").where(~F.col("moved")).select("source").collect()
        if lost:
            raise OSError(f"archived files are missing: {', '.join(r['source'] for r in lost[:3])}")
    save_json(spark, f"{run_dir}/undone", {"at": utc_now()})


def archived_files(spark: SparkSession, spec: DatasetSpec, audit: DataFrame, storage_root: str = "") -> DataFrame:
    """Files that successful loads of a dataset archived: ``file`` (archive folder and name), ``file_path``,
    ``size_bytes`` and ``loaded_at``, the start of the run."""
    rule = ARCHIVE_RULES[spec.file_format]
    local = F.convert_timezone(None, F.lit(rule.time_zone), F.col("start_time").cast("timestamp_ntz"))
    runs = audit.where(
        (F.col("dataset_name") == spec.dataset_name) & (F.col("target_table") == spec.target_table)
        & (F.col("execution_status") == "success") & F.col("processed_file").isNotNull()
    ).select("start_time", F.date_format(local, rule.stamp_pattern).alias("stamp"), F.explode(F.split("processed_file", ", ")).alias("name"))
    root = join_path(storage_root, spec.archive_loc)
    present = list_folders(runs.select(F.concat(F.lit(root), "stamp").alias("folder")).distinct())
    named = runs.select(F.concat_ws("/", "stamp", "name").alias("file"), F.concat(F.lit(root), "stamp", F.lit("/"), "name").alias("file_path"), F.col("start_time").alias("loaded_at"))
    return named.dropDuplicates(["file"]).join(present, "file_path")


def rebuild_target(spark: SparkSession, spec: DatasetSpec, audit_table: str = AUDIT_TABLE, storage_root: str = "") -> None:
    """Restore a lost target from the files that its loads archived, as the audit table names them.

    Rows get the lineage of their first load.  They replace what the target holds, so rebuilding again
    changes nothing.  Files still in the landing folder, and files that other datasets archived in the
    same place, are not read.  Archived files stay where they are.
    """
    files = archived_files(spark, spec, spark.table(audit_table), storage_root)
    business = business_schema(table_schema(spark, spec.target_table))
    listed = files.where("size_bytes > 0").select("file_path").collect()
    paths = sorted(r["file_path"] for r in listed)
    if spec.file_format == "csv":
        rows = read_csv(spark, paths, business, spec.dialect, with_file=True)
    else:
        rows = read_parquet(spark, paths, business, with_file=True)
    if spec.trim_columns:
        rows = trim_trailing_spaces(rows)
    folder = F.element_at(F.split(FILE_COLUMN, "/"), -2)
    named = rows.withColumn("file", F.concat_ws("/", folder, file_name_of(F.col(FILE_COLUMN))))
    timed = join_lookup(named, files.select("file", "loaded_at"), "file")
    stamped = stamp_lineage(timed, spec.sp_user, utc_now())
    times = {c: F.col("loaded_at") for c in LINEAGE_COLUMNS if stamped.schema[c].dataType.typeName() == "timestamp"}
    write_batch(stamped.withColumns(times), spec.target_table, f"rebuilt-{utc_now():%Y%m%dT%H%M%S%f}", replace_all=True)
