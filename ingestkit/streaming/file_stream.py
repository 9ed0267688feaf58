"""Checkpointed file-stream loads: drain the files of a landing folder not yet loaded.

The folder is read with ``spark.readStream`` typed by the target, and drained with an
available-now trigger, so a run loads every unseen file and stops.  With ``max_files`` the
backlog is cut into micro-batches of at most that many files (oldest first); without it one
micro-batch takes everything new.

Each micro-batch is written by ``foreachBatch`` into its own ``_load_id`` partition with a static
partition overwrite, which makes a replayed micro-batch idempotent.  Per micro-batch the rows
written are observed on the write (one pass) and recorded in the dataset's state folder.  The files
of a micro-batch, empty ones included, are those the stream itself noted in its checkpoint.  Both
drive the audit row, the archive and the micro-batch report.

A full load starts a new checkpoint generation (the old one is kept, never deleted), loads every
file present, and then detaches every partition of earlier generations.

The checkpoint lives under the state folder, never inside the landing folder.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.operators.counts import Reconciliation
from ingestkit.operators.loads import finish_run, load_json, save_json, shape_batch
from ingestkit.operators.writes import (
    detach_partitions,
    add_lineage_columns,
    align_to_target,
    evolve_schema,
    keeps_load_ids,
    load_partitions,
    partition_rows,
    write_batch,
)
from ingestkit.sources.files import (
    bind_parquet,
    file_name_of,
    infer_parquet_schema,
    csv_records,
    type_text_columns,
)
from ingestkit.sources.manifest import dataset_manifest, is_data_file
from ingestkit.spec import DATA_SUFFIXES, DatasetSpec
from ingestkit.storage import join_path, list_names, path_exists, read_text, shared_listing, write_text
from ingestkit.tables import business_schema, count_rows, has_load_partition, table_schema

BATCH_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("generation", T.IntegerType(), False),
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("run_id", T.StringType(), False),
        T.StructField("file_entry", T.LongType(), False),
        T.StructField("rows", T.LongType(), False),
        T.StructField("replaced", T.LongType(), True),
    ]
)


# A stream passes over files this much older than the newest it has seen.  Late and moved files keep
# their old times, so the span is longer than any landing history.
MAX_FILE_AGE = "36500d"


def glob_for(spec: DatasetSpec) -> str:
    """A Hadoop glob matching the data file names of a dataset's source location."""
    if spec.is_single_file:
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", spec.source_loc.rsplit("/", 1)[1])
    exts = [s.lstrip(".") for s in DATA_SUFFIXES[spec.file_format]]
    return "*.{" + ",".join(exts) + "}" if len(exts) > 1 else "*." + exts[0]


def source_folder(spec: DatasetSpec) -> str:
    return spec.source_loc.rsplit("/", 1)[0] + "/"


def generations(spark: SparkSession, state_dir: str) -> list[int]:
    names = list_names(spark, f"{state_dir}/checkpoints")
    return sorted(int(n.split("-")[1]) for n in names if n.startswith("gen-"))


def stored_schema(spark: SparkSession, state_dir: str) -> T.StructType | None:
    text = read_text(spark, f"{state_dir}/checkpoints/_schema.json")
    return T.StructType.fromJson(json.loads(text)) if text else None


def filled_files(spark: SparkSession, spec: DatasetSpec, storage_root: str) -> DataFrame:
    """Paths of a dataset's landed data files that are not empty; an empty file has no footer."""
    landed = dataset_manifest(spark, spec, storage_root)
    return landed.where(F.col("size_bytes") > 0).select("file_path").orderBy("file_path")


def infer_and_store_schema(
    spark: SparkSession, spec: DatasetSpec, storage_root: str, state_dir: str
) -> T.StructType:
    """The schema of a target that has none: inferred once from the landed files and stored
    beside the checkpoint, then reused unchanged by later runs."""
    known = stored_schema(spark, state_dir)
    if known is not None:
        return known
    paths = [r["file_path"] for r in filled_files(spark, spec, storage_root).collect()]
    if not paths:
        raise ValueError(f"no rows have landed in {spec.source_loc} to infer a schema from")
    if spec.file_format == "parquet":
        schema = infer_parquet_schema(spark, paths)
    else:
        opts = spec.dialect.reader_options() | {"inferSchema": "true"}
        schema = spark.read.options(**opts).csv(paths).schema
    write_text(spark, f"{state_dir}/checkpoints/_schema.json", schema.json())
    return schema


def _stream_read_schema(business: T.StructType, paths: list[str], spark: SparkSession) -> T.StructType:
    """Parquet read schema for a stream: DATE targets are read with the type the files have, a date
    or a timestamp."""
    landed = {}
    if paths and any(isinstance(f.dataType, T.DateType) for f in business.fields):
        landed = {f.name: f.dataType for f in infer_parquet_schema(spark, paths).fields}
    fields = []
    for f in business.fields:
        if isinstance(f.dataType, T.DateType):
            fields.append(T.StructField(f.name, landed.get(f.name, T.TimestampType()), True))
        else:
            fields.append(f)
    return T.StructType(fields)


def open_stream(
    spark: SparkSession, spec: DatasetSpec, storage_root: str, business: T.StructType, max_files: int | None
) -> DataFrame:
    """The source location as a stream typed by the target's business columns."""
    folder = join_path(storage_root, source_folder(spec))
    reader = spark.readStream.option("pathGlobFilter", glob_for(spec)).option("maxFileAge", MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if spec.file_format == "csv":
        return type_text_columns(csv_records(reader, folder, business, spec.dialect), business)
    newest = filled_files(spark, spec, storage_root).orderBy(F.desc("file_path")).limit(1)
    paths = [r["file_path"] for r in newest.collect()]
    raw = reader.schema(_stream_read_schema(business, paths, spark)).parquet(folder)
    # a file named like a checkpoint is no data file, here as in a manifest
    raw = raw.where(~file_name_of(F.col("_metadata.file_path")).contains("checkpoint"))
    return bind_parquet(raw, business)


def current_log(names: list[str]) -> list[str]:
    """Files of a stream's log that together hold every entry once: the last compacted one, which repeats
    all entries before it, and those written since."""
    entries = {int(name.split(".")[0]): name for name in sorted(names) if re.fullmatch(r"\d+(\.compact)?", name)}
    start = max((at for at, name in entries.items() if name.endswith(".compact")), default=0)
    return [name for at, name in sorted(entries.items()) if at >= start]


def stream_files(spark: SparkSession, spec: DatasetSpec, checkpoint: str) -> DataFrame:
    """The data files that a stream has taken, from the file log in its checkpoint: ``file_entry``
    (the log entry, one or more for a micro-batch) and the columns of a manifest."""
    location = f"{checkpoint}/sources/0"
    schema = "path string, batchId bigint"
    entries = current_log(list_names(spark, location))
    if entries:
        log = spark.read.schema(schema).json([f"{location}/{name}" for name in entries]).where(F.col("path").isNotNull())
    else:
        log = spark.createDataFrame([], schema)
    taken = log.select(
        F.col("batchId").alias("file_entry"), F.lit(source_folder(spec)).alias("folder"),
        file_name_of(F.col("path")).alias("name"), F.col("path").alias("file_path"),
    ).distinct()
    taken = taken.withColumn("path", F.concat("folder", "name"))
    return taken.where(is_data_file(F.col("name"), F.col("path"), spec.file_format))


def last_file_entry(spark: SparkSession, checkpoint: str, batch_id: int) -> int:
    """The last entry of the stream's file log that a micro-batch covers."""
    offsets = read_text(spark, f"{checkpoint}/offsets/{batch_id}")
    return int(json.loads(offsets.splitlines()[-1])["logOffset"])


def batch_records(spark: SparkSession, state_dir: str, generation: int | None = None) -> DataFrame:
    """Recorded micro-batches of a dataset's stream loads (one row per micro-batch)."""
    location = f"{state_dir}/batches"
    if not path_exists(spark, location):
        return spark.createDataFrame([], BATCH_RECORD_SCHEMA)
    records = spark.read.schema(BATCH_RECORD_SCHEMA).json(location)
    if generation is not None:
        records = records.where(F.col("generation") == generation)
    return records


def stream_load(
    spark: SparkSession,
    spec: DatasetSpec,
    *,
    storage_root: str,
    state_dir: str,
    audit_table: str,
    clock: Callable[[], datetime],
    max_files: int | None = None,
    keep_existing: bool = False,
) -> DataFrame:
    """Drain the unseen files of a dataset's folder into its target; return the audit row.

    A full load forgets which files were seen and reloads every file present; it replaces the
    target's rows unless ``keep_existing``, in which case the reloaded rows are appended to them.
    If a full load fails, what it wrote is detached and the earlier rows stay.

    The run settles every micro-batch not settled yet, those of a run that stopped before its audit
    included: it counts their rows, audits their files and archives them.
    """
    start = clock()
    now = start
    target = spec.target_table
    replaces = spec.load_type == "full_load"
    gens = generations(spark, state_dir)
    generation = (gens[-1] + 1 if gens else 0) if replaces else (gens[-1] if gens else 0)
    checkpoint = f"{state_dir}/checkpoints/gen-{generation:06d}"
    run_id = f"{start:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    run_dir = f"{state_dir}/runs/{run_id}"

    business = business_schema(table_schema(spark, target))
    if not business.fields:
        # a target created without business columns takes the schema inferred from its files
        business = infer_and_store_schema(spark, spec, storage_root, state_dir)
        evolve_schema(spark, target, business)
    stream = shape_batch(open_stream(spark, spec, storage_root, business, max_files), spec, now)
    # a backlog can take thousands of micro-batches, so what is the same for all is looked up once
    own_partition = has_load_partition(spark, target)
    if own_partition:
        stream = align_to_target(stream, target)
    lineage_added = False
    before = count_rows(spark, target)
    generation_prefix = f"g{generation:06d}-"
    stored_before = set(load_partitions(spark, target)) if keeps_load_ids(spark, target) else set()

    def write_micro_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal lineage_added
        # the rows of the micro-batch are observed on the write itself: one pass
        observed = Observation(f"rows_{uuid.uuid4().hex}")
        batch = batch.observe(observed, F.count(F.lit(1)).alias("rows"))
        load_id = f"g{generation:06d}-b{batch_id:09d}"
        # a replayed micro-batch replaces what its first attempt stored
        replaced = partition_rows(batch.sparkSession, target, load_id) if load_id in stored_before else 0
        if not lineage_added:
            add_lineage_columns(target, batch)
            lineage_added = True
        write_batch(batch, target, load_id, replace_all=False, aligned_before=own_partition)
        record = {
            "generation": generation, "batch_id": batch_id, "run_id": run_id,
            "file_entry": last_file_entry(batch.sparkSession, checkpoint, batch_id),
            "rows": int(observed.get["rows"]), "replaced": replaced,
        }
        save_json(batch.sparkSession, f"{state_dir}/batches/g{generation:06d}-b{batch_id:09d}.json", record)

    # a stream keeps the settings that it starts with, so its micro-batches are listed like this too
    with shared_listing(spark):
        query = (
            stream.writeStream.foreachBatch(write_micro_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    except Exception:
        if replaces:
            earlier = {p for p in load_partitions(spark, target) if not p.startswith(generation_prefix)}
            detach_partitions(spark, target, keep=earlier)
        raise

    settled_file = f"{state_dir}/settled-g{generation:06d}.json"
    settled = load_json(spark, settled_file) or {"batch_id": -1, "file_entry": -1}
    mine = batch_records(spark, state_dir, generation).where(F.col("batch_id") > settled["batch_id"])
    stopped = F.col("run_id") != run_id
    totals = mine.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(~stopped, F.col("replaced"))), F.lit(0)).alias("replaced"),
        F.coalesce(F.sum(F.when(stopped, F.col("rows"))), F.lit(0)).alias("earlier"),
        F.max("batch_id").alias("batch_id"),
        F.coalesce(F.max("file_entry"), F.lit(-1)).alias("file_entry"),
    ).first()
    source, replaced = totals["rows"], totals["replaced"]
    if not replaces:
        # rows of a stopped run were in the target before this one began
        before -= int(totals["earlier"])
    if replaces and (keep_existing or totals["batch_id"] is None):
        # a full load that found nothing to read, or keeps what is there, only appends
        replaces = False
    if replaces:
        detach_partitions(
            spark, target, keep={p for p in load_partitions(spark, target) if p.startswith(generation_prefix)}
        )
    counts = Reconciliation(
        source=int(source), before=before, after=count_rows(spark, target), replaces=replaces,
        replaced=int(replaced),
    )
    files = stream_files(spark, spec, checkpoint).where(
        F.col("file_entry").between(settled["file_entry"] + 1, totals["file_entry"])
    ).dropDuplicates(["path"])
    row = finish_run(
        spark, spec, files=files, counts=counts, start=start, end=clock(), now=now,
        run_dir=run_dir, audit_table=audit_table, storage_root=storage_root,
    )
    if totals["batch_id"] is not None and counts.balanced:
        save_json(
            spark, settled_file, {"batch_id": totals["batch_id"], "file_entry": totals["file_entry"]}
        )
    save_json(spark, f"{run_dir}/done", {"run_id": run_id})
    return row


def drain_to_parquet(
    spark: SparkSession,
    spec: DatasetSpec,
    business: T.StructType,
    *,
    storage_root: str,
    output: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Read a landing folder as a stream typed by ``business`` and drain every unseen file into
    a checkpointed Parquet folder; returns what the folder holds.  Rerunning adds only files that
    landed since."""
    stream = open_stream(spark, spec, storage_root, business, max_files)
    query = (
        stream.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(business).parquet(output)


def micro_batch_report(spark: SparkSession, spec: DatasetSpec, state_dir: str) -> DataFrame:
    """Files and rows per micro-batch of a dataset's current stream generation, with running rows.
    Empty files count as files."""
    gens = generations(spark, state_dir)
    generation = gens[-1] if gens else 0
    # one small record per micro-batch, so a window over all of them is small
    order = Window.orderBy("batch_id")
    records = batch_records(spark, state_dir, generation).select(
        "batch_id", "rows", F.sum("rows").over(order).alias("running_rows"),
        F.sequence(F.lag("file_entry", 1, -1).over(order) + 1, "file_entry").alias("_entries"),
    )
    taken = stream_files(spark, spec, f"{state_dir}/checkpoints/gen-{generation:06d}")
    per_entry = taken.groupBy("file_entry").agg(F.count(F.lit(1)).alias("_files"))
    return (
        records.withColumn("file_entry", F.explode("_entries"))
        .join(per_entry, "file_entry", "left")
        .groupBy(F.col("batch_id").alias("batch_no"), "rows", "running_rows")
        .agg(F.coalesce(F.sum("_files"), F.lit(0)).alias("files"))
        .select("batch_no", "files", "rows", "running_rows")
    )


__all__ = ["micro_batch_report", "stream_load", "batch_records", "infer_and_store_schema"]
