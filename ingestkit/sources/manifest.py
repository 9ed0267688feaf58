"""Landing manifests: which entries of a landing folder are data files a load may read.

A data file of a CSV folder ends in ``.csv``, ``.txt``, ``.tsv`` or ``.csv.gz``; of a Parquet
folder in ``.parquet`` with no ``checkpoint`` in its path.  Names starting with ``_`` or ``.``
(markers, sidecars, checkpoints) never count.  Names compare case-sensitively.

The same rules work on a live folder listing and on a stored listing table, so reports over past
landings and the loads themselves agree on what a data file is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.spec import DATA_SUFFIXES, DatasetSpec
from ingestkit.storage import join_path, list_entries


def _ends_with_any(name: Column, suffixes: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | name.endswith(s)
    return cond


def visible_name(name: Column) -> Column:
    return ~(name.startswith("_") | name.startswith("."))


def is_data_file(name: Column, path: Column, file_format: str | Column) -> Column:
    """Whether an entry is a data file of a folder of the given format (a name or a column)."""
    csv_rule = _ends_with_any(name, DATA_SUFFIXES["csv"])
    parquet_rule = _ends_with_any(name, DATA_SUFFIXES["parquet"]) & ~path.contains("checkpoint")
    if isinstance(file_format, str):
        fmt_rule = {"csv": csv_rule, "parquet": parquet_rule}.get(file_format, F.lit(False))
    else:
        fmt_rule = (
            F.when(file_format == "csv", csv_rule)
            .when(file_format == "parquet", parquet_rule)
            .otherwise(csv_rule | parquet_rule)
        )
    return visible_name(name) & fmt_rule


def non_data_kind(name: Column, path: Column) -> Column:
    """Why an entry is not a data file: a checkpoint, a hidden name, or something else."""
    return (
        F.when(path.contains("checkpoint"), "checkpoint")
        .when(~visible_name(name), "hidden")
        .otherwise("other")
    )


def folder_formats(datasets: DataFrame) -> DataFrame:
    """Landing folder -> file format, from the dataset config (folders may be shared)."""
    return datasets.select(
        F.col("source_loc").alias("folder"), F.col("file_format")
    ).distinct()


def classify_listing(listing: DataFrame, datasets: DataFrame) -> DataFrame:
    """Add ``file_format`` and ``is_data`` to a stored listing (folder, name, path, ...).

    The config is one row per dataset; it is broadcast when a count shows it small.  Folders no
    dataset names take either format's rule.
    """
    from ingestkit.operators.sizing import broadcast_if_small

    formats = broadcast_if_small(
        folder_formats(datasets).groupBy("folder").agg(F.min("file_format").alias("file_format"))
    )
    out = listing.join(formats, "folder", "left")
    return out.withColumn("is_data", is_data_file(F.col("name"), F.col("path"), F.col("file_format")))


def landing_manifest(
    spark: SparkSession, source_loc: str, file_format: str, storage_root: str = ""
) -> DataFrame:
    """List a landing folder's data files: folder, name, path (logical), file_path (physical),
    size_bytes and modified_at.  Empty files are listed; a missing folder lists nothing."""
    physical = join_path(storage_root, source_loc)
    entries = list_entries(spark, physical).withColumn(
        "path", F.concat(F.lit(source_loc), F.col("name"))
    )
    # the rules look at the landing path, never at where the landing zone is mounted
    return entries.where(
        ~F.col("is_dir") & is_data_file(F.col("name"), F.col("path"), file_format)
    ).select(
        F.lit(source_loc).alias("folder"),
        "name",
        "path",
        "file_path",
        "size_bytes",
        "modified_at",
    )


def single_file_manifest(
    spark: SparkSession, source_loc: str, storage_root: str = ""
) -> DataFrame:
    """Manifest of a source location that names one file."""
    physical = join_path(storage_root, source_loc)
    folder, name = source_loc.rsplit("/", 1)
    parent = physical.rsplit("/", 1)[0]
    return (
        list_entries(spark, parent)
        .where((F.col("name") == name) & ~F.col("is_dir"))
        .select(
            F.lit(folder + "/").alias("folder"),
            "name",
            F.lit(source_loc).alias("path"),
            "file_path",
            "size_bytes",
            "modified_at",
        )
    )


def dataset_manifest(spark: SparkSession, spec: DatasetSpec, storage_root: str = "") -> DataFrame:
    """Manifest of a dataset's source location, a folder or one file."""
    if spec.is_single_file:
        return single_file_manifest(spark, spec.source_loc, storage_root)
    return landing_manifest(spark, spec.source_loc, spec.file_format, storage_root)


def processed_file_text(files: DataFrame, group: str = "folder") -> DataFrame:
    """The audit's file-name text per group: names sorted by code point, joined by ``', '``.

    Null when a group has no file.  Sorting is by UTF-8 bytes, which is code point order.
    """
    return files.groupBy(group).agg(
        F.array_join(F.array_sort(F.collect_list("name")), ", ").alias("processed_file")
    )
