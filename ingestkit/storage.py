"""File-system helpers shared by readers, archiving and run state.

Paths are Hadoop paths, so the same code serves local disks, HDFS and object stores.  Listing a
landing folder is a metadata call made once per run, the same call Spark's own file index makes
before a scan; the listing then becomes a DataFrame so every later step is a Spark job.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ingestkit.taskfs import task_filesystem

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), False),
        T.StructField("file_path", T.StringType(), False),
        T.StructField("size_bytes", T.LongType(), False),
        T.StructField("modified_at", T.TimestampType(), False),
        T.StructField("is_dir", T.BooleanType(), False),
    ]
)


def join_path(root: str, logical: str) -> str:
    """Place a logical landing/archive path (``/landing/x/``) under a storage root."""
    if not root:
        return logical
    return root.rstrip("/") + "/" + logical.lstrip("/")


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for run state: ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage; a checkpoint folder set on the context serves
    as well.  Where neither is set, a session on one machine gets a fresh temporary folder; on a
    cluster, whose machines do not share such a folder, this is an error.
    """
    conf = spark.sparkContext.getConf()
    shared = (
        conf.get("spark.checkpoint.dir", None)
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        import tempfile

        shared = tempfile.mkdtemp(prefix="ingestkit-")
        spark.sparkContext.setCheckpointDir(shared)
    return shared.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared work dir, unique to one run."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_work_dir(spark)}/ingestkit/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per entry directly inside ``folder`` (not recursive), hidden names included.

    A missing folder lists as empty.  Sizes are bytes on storage; empty files are kept, which a
    Spark file scan would skip.
    """
    fs, jpath = _fs(spark, folder)
    rows = []
    if fs.exists(jpath):
        for status in fs.listStatus(jpath):
            p = status.getPath()
            rows.append(
                (
                    p.getName(),
                    p.toString(),
                    int(status.getLen()),
                    datetime.fromtimestamp(status.getModificationTime() / 1000.0, tz=timezone.utc),
                    bool(status.isDirectory()),
                )
            )
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def list_folders(folders: DataFrame) -> DataFrame:
    """Files in many folders, listed by tasks: ``file_path`` (the folder as given, then the name) and
    ``size_bytes``.  ``folders`` has one column; missing folders list nothing."""

    def entries(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs

        for batch in batches:
            for folder in batch.column(0).to_pylist():
                files, inner = task_filesystem(folder)
                found = files.get_file_info(pafs.FileSelector(inner, allow_not_found=True))
                found = [f for f in found if f.type == pafs.FileType.File]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{folder}/{f.base_name}" for f in found], pa.string()), pa.array([f.size for f in found], pa.int64())],
                    names=["file_path", "size_bytes"],
                )

    return folders.mapInArrow(entries, "file_path string, size_bytes long")


@contextmanager
def shared_listing(spark: SparkSession) -> Iterator[None]:
    """Within this block one task per core lists the paths of a scan.  By default Spark starts a task for
    each path, up to 10,000, and with thousands of small files those take longer than reading them."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a small state folder (run ids, generations)."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small state document (a marker or a schema) atomically enough for run state."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
