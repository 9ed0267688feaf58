"""Typed readers of landing files: CSV bound by position, Parquet bound by name.

Both readers are typed by the target table's business columns and never infer a schema on the
load path.  They accept a batch (``spark.read``) or a stream (``spark.readStream``) reader, so the
batch and streaming loads read identically.

CSV: fields are read as text with the dataset's dialect in ``PERMISSIVE`` mode (missing fields are
null, surplus fields dropped, every physical record kept) and then typed strictly on the JVM, see
:mod:`ingestkit.functions.parsing`.

Parquet: columns bind by name; columns a file lacks are null and extra ones are never read.  A
column the target types as DATE is read with the file's own timestamp type and narrowed to its UTC
date afterwards, because a Parquet timestamp cannot be read under a DATE schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.functions.columns import timestamp_to_date
from ingestkit.functions.parsing import strict_cast
from ingestkit.spec import CsvDialect
from ingestkit.storage import shared_listing

FILE_COLUMN = "_source_file"
# Record position inside a landing file: the split a record was read from, then its order in it.
POSITION_COLUMNS = ("_block_start", "_record_pos")


def file_name_of(path):
    """The file name at the end of a scan's ``_metadata.file_path``, which is URI-encoded
    (a space is ``%20``, while ``+`` stays as it is)."""
    last = F.element_at(F.split(path, "/"), -1)
    return F.url_decode(F.regexp_replace(last, "\\+", "%2B"))


def text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def type_text_columns(raw: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type text columns strictly by ``schema``; columns named in ``keep`` pass through."""
    return raw.select(
        *[strict_cast(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema.fields],
        *[F.col(k) for k in keep],
    )


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def csv_records(reader, paths, schema: T.StructType, dialect: CsvDialect, keep: dict[str, Column] | None = None) -> DataFrame:
    """CSV records as text columns named as in ``schema``, bound by position, with the ``keep`` columns
    of the scan.  ``reader`` is ``spark.read`` or ``spark.readStream``.

    Where a record is a line, every line gives a row: files are read as text and their lines parsed,
    because a CSV scan leaves out blank lines.  Records over several lines, and files with a header,
    need the CSV scan.
    """
    keep = keep or {}
    options = dialect.reader_options()
    if dialect.multiline or dialect.header:
        return reader.schema(text_schema(schema)).options(**options).csv(paths).withColumns(keep)
    ddl = ", ".join(f"`{f.name}` STRING" for f in schema.fields)
    names = ("sep", "quote", "escape", "mode", "ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace")
    parsed = F.from_csv("value", ddl, {name: options[name] for name in names}).alias("_record")
    return reader.text(paths).select(parsed, *[c.alias(name) for name, c in keep.items()]).select("_record.*", *keep)


def read_csv(
    spark: SparkSession,
    paths: list[str],
    schema: T.StructType,
    dialect: CsvDialect,
    *,
    with_file: bool = False,
    with_position: bool = False,
) -> DataFrame:
    """Read CSV files typed by ``schema``'s columns, bound by position.

    One row per record, blank lines included; unparseable, empty or missing fields are null and surplus fields are
    dropped.  With ``with_file`` the physical file path is kept in ``_source_file``.  With
    ``with_position`` each record also gets its place in the file: ``_block_start`` (offset of the
    split it was read from) and ``_record_pos`` (increasing along the split), which together order
    a file's records as written, also when a large file is read in several splits.
    """
    keep = ((FILE_COLUMN,) if with_file or with_position else ()) + (
        POSITION_COLUMNS if with_position else ()
    )
    if not paths:
        out = empty_frame(spark, schema)
        for k in keep:
            out = out.withColumn(k, F.lit(None).cast("string" if k == FILE_COLUMN else "bigint"))
        return out
    places = (F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    with shared_listing(spark):
        raw = csv_records(spark.read, paths, schema, dialect, dict(zip(keep, places, strict=False)))
    return type_text_columns(raw, schema, keep)


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Physical lines of text files: ``_source_file``, ``line`` and the line's place, which
    :func:`number_lines` turns into a line number.

    A carriage return before the line end belongs to the terminator.
    """
    if not paths:
        columns = [T.StructField(FILE_COLUMN, T.StringType()), T.StructField("line", T.StringType())]
        places = [T.StructField(c, T.LongType()) for c in POSITION_COLUMNS]
        return empty_frame(spark, T.StructType(columns + places))
    with shared_listing(spark):
        text = spark.read.text(paths)
    return text.select(
        F.col("_metadata.file_path").alias(FILE_COLUMN),
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias(POSITION_COLUMNS[0]),
        F.monotonically_increasing_id().alias(POSITION_COLUMNS[1]),
    )


def number_lines(some: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the 1-based ``line_no`` to ``some`` of the lines that :func:`read_lines` returned.

    A split's first place and its number of lines come from a scan that aggregates to one row per
    split, so only the lines to number and those small rows are shuffled, never all text.
    """
    from pyspark.sql import Window

    split, place = [FILE_COLUMN, POSITION_COLUMNS[0]], POSITION_COLUMNS[1]
    splits = lines.groupBy(*split).agg(F.min(place).alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(FILE_COLUMN).orderBy(POSITION_COLUMNS[0]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        *split, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset")
    )
    numbered = some.join(offsets, split).withColumn("line_no", F.col(place) + F.col("_offset"))
    return numbered.drop("_offset", *POSITION_COLUMNS)


def parquet_read_schema(spark: SparkSession, paths: list[str], target: T.StructType) -> T.StructType:
    """The schema to scan Parquet files with so that they bind to ``target`` by name.

    DATE columns take the files' own type (one footer is read); if that file lacks one, the
    footers of all files are merged to find it.
    """
    date_cols = [f.name for f in target.fields if isinstance(f.dataType, T.DateType)]
    if not date_cols or not paths:
        return target
    found = {f.name.lower(): f.dataType for f in spark.read.parquet(paths[0]).schema.fields}
    if any(c.lower() not in found for c in date_cols):
        merged = read_parquet_merged(spark, paths).schema
        found = {f.name.lower(): f.dataType for f in merged.fields}
    fields = []
    for f in target.fields:
        file_type = found.get(f.name.lower())
        if isinstance(f.dataType, T.DateType) and isinstance(
            file_type, (T.TimestampType, T.TimestampNTZType)
        ):
            fields.append(T.StructField(f.name, file_type, True))
        else:
            fields.append(f)
    return T.StructType(fields)


def bind_parquet(df: DataFrame, target: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Narrow timestamp columns whose target is DATE and order columns as the target."""
    narrowed = timestamp_to_date(df, target)
    return narrowed.select(*[F.col(f"`{f.name}`") for f in target.fields], *[F.col(k) for k in keep])


def read_parquet(
    spark: SparkSession,
    paths: list[str],
    target: T.StructType,
    *,
    with_file: bool = False,
) -> DataFrame:
    """Read Parquet files bound by name to ``target``.  Pass only non-empty files: a 0-byte
    file holds no rows and is not a Parquet file."""
    if not paths:
        out = empty_frame(spark, target)
        return out.withColumn(FILE_COLUMN, F.lit(None).cast("string")) if with_file else out
    schema = parquet_read_schema(spark, paths, target)
    with shared_listing(spark):
        raw = spark.read.schema(schema).parquet(*paths)
    if with_file:
        raw = raw.withColumn(FILE_COLUMN, F.col("_metadata.file_path"))
    return bind_parquet(raw, target, (FILE_COLUMN,) if with_file else ())


def read_parquet_merged(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read Parquet files with differing columns under the union of their schemas; each file's
    missing columns are null and every column keeps the files' type."""
    if not paths:
        return spark.createDataFrame([], T.StructType([]))
    with shared_listing(spark):
        return spark.read.option("mergeSchema", "true").parquet(*paths)


def infer_parquet_schema(spark: SparkSession, paths: list[str]) -> T.StructType:
    """The union of the files' Parquet schemas, merged from their footers on the executors."""
    return read_parquet_merged(spark, paths).schema
