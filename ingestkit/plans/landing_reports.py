"""Reports over the landing listing and the raw text of CSV files.

The listing (``landing_files``) records every entry that landed, including markers and
sidecars; :func:`ingestkit.sources.manifest.is_data_file` decides which entries a load reads,
using each folder's format from the dataset config.  The CSV text checks take a table of raw lines
(file, line number, text) and split fields on the JVM, so they see records exactly as written,
before any reader pads or truncates them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.functions.columns import utc_date
from ingestkit.functions.csvtext import split_fields
from ingestkit.functions.parsing import fails_type
from ingestkit.operators.sizing import join_lookup
from ingestkit.plans.tables import load
from ingestkit.sources.manifest import classify_listing, non_data_kind, processed_file_text
from ingestkit.tables import business_schema, schema_from_columns

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# DuckDB view with the data-file rule over the listing, shared by the SQL below.
DATA_FILES_SQL = """
WITH fmt AS (SELECT source_loc AS folder, min(file_format) AS file_format FROM datasets GROUP BY 1),
l AS (
  SELECT f.*, fmt.file_format,
    NOT (f.name LIKE '\\_%' ESCAPE '\\' OR f.name LIKE '.%') AND (
      (fmt.file_format = 'csv' AND (f.name LIKE '%.csv' OR f.name LIKE '%.txt' OR f.name LIKE '%.tsv' OR f.name LIKE '%.csv.gz'))
      OR (fmt.file_format = 'parquet' AND f.name LIKE '%.parquet' AND f.path NOT LIKE '%checkpoint%')
      OR (fmt.file_format IS NULL AND ((f.name LIKE '%.csv' OR f.name LIKE '%.txt' OR f.name LIKE '%.tsv' OR f.name LIKE '%.csv.gz')
          OR (f.name LIKE '%.parquet' AND f.path NOT LIKE '%checkpoint%')))
      OR (fmt.file_format NOT IN ('csv', 'parquet') AND ((f.name LIKE '%.csv' OR f.name LIKE '%.txt' OR f.name LIKE '%.tsv' OR f.name LIKE '%.csv.gz')
          OR (f.name LIKE '%.parquet' AND f.path NOT LIKE '%checkpoint%')))
    ) AS is_data
  FROM landing_files f LEFT JOIN fmt USING (folder))
"""


def data_files(landing: DataFrame, datasets: DataFrame) -> DataFrame:
    """The listing's data files (see the module docstring)."""
    return classify_listing(landing, datasets).where("is_data")


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_listing(load(spark, tables_dir, "landing_files"), load(spark, tables_dir, "datasets"))


# ---------------------------------------------------------------- arrivals

def arrivals_per_day(files: DataFrame) -> DataFrame:
    return files.groupBy("folder", utc_date(F.col("modified_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.count(F.when(F.col("name").contains("_resend"), 1)).alias("resent"),
    )


FILE_ARRIVAL_DAILY_SQL = DATA_FILES_SQL + """
SELECT folder, CAST(timezone('UTC', modified_at) AS DATE) AS day, count(*) AS files,
       sum(size_bytes)::BIGINT AS bytes, count(*) FILTER (WHERE name LIKE '%\\_resend%' ESCAPE '\\') AS resent
FROM l WHERE is_data GROUP BY 1, 2
"""


def file_arrival_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes landed per folder per UTC day."""
    return arrivals_per_day(_listing(spark, tables_dir).where("is_data"))


# ---------------------------------------------------------------- late files

def late_arrivals(files: DataFrame, min_lag_days: int = 2) -> DataFrame:
    """Files that landed ``min_lag_days`` or more whole days after the business day in their
    name (the first 8-digit ``yyyyMMdd`` after the first ``_``)."""
    digits = F.regexp_extract("name", r"^[^_]*_.*?(?<![0-9])([0-9]{8})(?![0-9])", 1)
    day = F.try_to_date(F.when(digits != "", digits), "yyyyMMdd")
    dated = files.withColumn("business_day", day).where(F.col("business_day").isNotNull())
    day_start = F.unix_date("business_day").cast("bigint") * F.lit(MICROS_PER_DAY)
    lag = F.floor((F.unix_micros("modified_at") - day_start) / F.lit(MICROS_PER_DAY)).cast("int")
    return (
        dated.withColumn("lag_days", lag)
        .where(F.col("lag_days") >= min_lag_days)
        .select("path", "business_day", "modified_at", "lag_days")
    )


LATE_FILES_SQL = DATA_FILES_SQL + """,
d AS (SELECT path, modified_at,
             try_strptime(regexp_extract(name, '^[^_]*_[^0-9]*(?:[0-9]{1,7}[^0-9]+)*([0-9]{8})(?:[^0-9]|$)', 1), '%Y%m%d')::DATE AS business_day
      FROM l WHERE is_data)
SELECT path, business_day, modified_at,
       floor((epoch_us(modified_at) - epoch_us(business_day::TIMESTAMP)) / 86400000000)::INTEGER AS lag_days
FROM d WHERE business_day IS NOT NULL
  AND floor((epoch_us(modified_at) - epoch_us(business_day::TIMESTAMP)) / 86400000000) >= 2
"""


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed more than a day after their business day."""
    return late_arrivals(_listing(spark, tables_dir).where("is_data"))


# ---------------------------------------------------------------- resends

def resend_groups(files: DataFrame) -> DataFrame:
    base = F.regexp_replace("name", "_resend", "")
    return (
        files.groupBy("folder", base.alias("base_name"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.min("modified_at").alias("first_arrival"),
            F.max("modified_at").alias("last_arrival"),
        )
        .where(F.col("files") > 1)
    )


DUPLICATE_FILE_NAMES_SQL = DATA_FILES_SQL + """
SELECT folder, replace(name, '_resend', '') AS base_name, count(*) AS files,
       min(modified_at) AS first_arrival, max(modified_at) AS last_arrival
FROM l WHERE is_data GROUP BY 1, 2 HAVING count(*) > 1
"""


def duplicate_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing names that differ only by a resend marker, grouped to their original."""
    return resend_groups(_listing(spark, tables_dir).where("is_data"))


# ---------------------------------------------------------------- empty files

def empty_data_files(files: DataFrame, *contents: DataFrame) -> DataFrame:
    """Data files of size 0 with no rows in any of the content tables (keyed by file_id).

    Content tables are reduced to their distinct file ids before the anti join.
    """
    out = files.where(F.col("size_bytes") == 0)
    for content in contents:
        out = out.join(content.select("file_id").distinct(), "file_id", "left_anti")
    return out.select("path", "modified_at")


EMPTY_FILES_SQL = DATA_FILES_SQL + """
SELECT path, modified_at FROM l
WHERE is_data AND size_bytes = 0
  AND file_id NOT IN (SELECT file_id FROM csv_lines)
  AND file_id NOT IN (SELECT file_id FROM hub_scans)
"""


def empty_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files that landed with no content."""
    return empty_data_files(
        _listing(spark, tables_dir).where("is_data"),
        load(spark, tables_dir, "csv_lines"),
        load(spark, tables_dir, "hub_scans"),
    )


# ---------------------------------------------------------------- non-data entries

NON_DATA_ENTRIES_SQL = DATA_FILES_SQL + """
SELECT path,
       CASE WHEN path LIKE '%checkpoint%' THEN 'checkpoint'
            WHEN name LIKE '\\_%' ESCAPE '\\' OR name LIKE '.%' THEN 'hidden'
            ELSE 'other' END AS kind
FROM l WHERE NOT is_data
"""


def non_data_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing entries no load may read or archive, with their kind."""
    listing = _listing(spark, tables_dir)
    return listing.where(~F.col("is_data")).select(
        "path", non_data_kind(F.col("name"), F.col("path")).alias("kind")
    )


# ---------------------------------------------------------------- size quantiles

def size_quantiles(files: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of file sizes per folder.

    ``percentile_approx`` keeps a bounded sketch per folder (rank error ``1/accuracy``), so a
    folder with millions of files costs the same memory as a small one.
    """
    q = F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], accuracy)
    return files.groupBy("folder").agg(F.count(F.lit(1)).alias("files"), q.alias("q")).select(
        "folder",
        "files",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_file_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of landed file sizes per folder."""
    return size_quantiles(_listing(spark, tables_dir).where("is_data"))


# ---------------------------------------------------------------- processed file list

PROCESSED_FILE_LIST_SQL = DATA_FILES_SQL + """
SELECT folder, string_agg(name, ', ' ORDER BY name) FILTER (WHERE is_data) AS processed_file
FROM l GROUP BY folder
"""


def processed_file_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing folder, the audit's file-name text for all its data files."""
    listing = _listing(spark, tables_dir)
    names = processed_file_text(listing.where("is_data"))
    folders = listing.select("folder").distinct()
    return folders.join(names, "folder", "left")


# ---------------------------------------------------------------- CSV text checks

def csv_lines_with_paths(lines: DataFrame, landing: DataFrame, folders: list[str]) -> DataFrame:
    """Raw lines (file_id, line_no, line) of the data files of the given folders, with path."""
    files = landing.where(F.col("folder").isin(folders)).select("file_id", "folder", "name", "path")
    return join_lookup(lines, files, "file_id")


def strip_cr(line):
    """A carriage return before the line end belongs to the terminator."""
    return F.regexp_replace(line, "\r$", "")


def field_counts(lines: DataFrame, delimiter: str = ",", quote: str = '"', escape: str = "\\") -> DataFrame:
    """Records per (path, field count) of single-line CSV text."""
    n = F.size(split_fields(strip_cr(F.col("line")), delimiter, quote, escape)).cast("int")
    return lines.groupBy("path", n.alias("fields")).agg(F.count(F.lit(1)).alias("records"))


def field_count_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of field counts per CSV file of the single-line comma folders."""
    landing = data_files(load(spark, tables_dir, "landing_files"), load(spark, tables_dir, "datasets"))
    lines = csv_lines_with_paths(
        load(spark, tables_dir, "csv_lines"), landing, ["/landing/consignments/", "/landing/invoices/"]
    )
    return field_counts(lines)


def header_matches(lines: DataFrame, expected: list[str], delimiter: str = "|") -> DataFrame:
    """Per file: whether line 1 (a header) names ``expected`` in order, case-insensitive after
    trimming spaces, and whether it starts with a byte-order mark."""
    first = lines.where(F.col("line_no") == 1)
    text = strip_cr(F.col("line"))
    bom = text.startswith("\ufeff")
    names = F.split(F.regexp_replace(text, "^\ufeff", ""), re.escape(delimiter), -1)
    normalized = F.transform(names, lambda x: F.lower(F.trim(x)))
    want = F.array(*[F.lit(c.lower()) for c in expected])
    return first.select("path", bom.alias("has_bom"), (normalized == want).alias("matches"))


def header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header check of the shipper account files against raw.shipper_account."""
    landing = data_files(load(spark, tables_dir, "landing_files"), load(spark, tables_dir, "datasets"))
    lines = csv_lines_with_paths(load(spark, tables_dir, "csv_lines"), landing, ["/landing/shipper_accounts/"])
    schema = business_schema(schema_from_columns(load(spark, tables_dir, "target_columns"), "raw.shipper_account"))
    return header_matches(lines, [f.name for f in schema.fields])


def quarantine(
    lines: DataFrame,
    schema: T.StructType,
    delimiter: str = ",",
    quote: str = '"',
    escape: str = "\\",
) -> DataFrame:
    """Classify raw single-line CSV records: ``reason`` is null for a good line, else
    ``field_count`` or ``type:<first failing column>``.

    The field count comes from the JVM field splitter; the values are parsed by Spark's own CSV
    parser (``from_csv``, the parser the loads use), so quotes and escapes resolve exactly as they
    do when the line is loaded.  The parsed record is bound once, as a lambda variable, so a
    filter on ``reason`` pushed below this projection still parses each line once.
    """
    text = strip_cr(F.col("line"))
    ddl = ", ".join(f"`{f.name}` STRING" for f in schema.fields)
    options = {"sep": delimiter, "quote": quote, "escape": escape, "mode": "PERMISSIVE"}
    n = F.size(split_fields(text, delimiter, quote, escape))

    def classify(record):
        first_bad = F.coalesce(
            *[F.when(fails_type(record.getField(f.name), f.dataType), F.lit(f"type:{f.name}"))
              for f in schema.fields]
        )
        return F.when(n != len(schema.fields), F.lit("field_count")).otherwise(first_bad)

    reason = F.transform(F.array(F.from_csv(text, ddl, options)), classify)[0]
    return lines.withColumn("reason", reason)


def quarantine_malformed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines of the consignment files with the reason they fail."""
    landing = data_files(load(spark, tables_dir, "landing_files"), load(spark, tables_dir, "datasets"))
    lines = csv_lines_with_paths(load(spark, tables_dir, "csv_lines"), landing, ["/landing/consignments/"])
    schema = business_schema(schema_from_columns(load(spark, tables_dir, "target_columns"), "raw.consignment"))
    checked = quarantine(lines, schema)
    return checked.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")


# ---------------------------------------------------------------- redelivered files

def dedupe_redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-sent landing files whose content repeats an earlier file of the same folder."""
    from ingestkit.operators.dedupe import redelivered_files, row_fingerprints, text_fingerprints
    from ingestkit.storage import new_run_dir

    files = data_files(load(spark, tables_dir, "landing_files"), load(spark, tables_dir, "datasets"))
    prints = text_fingerprints(load(spark, tables_dir, "csv_lines")).unionByName(
        row_fingerprints(load(spark, tables_dir, "hub_scans"))
    )
    # one small row per file; stored, because finding copies reads them several times
    location = new_run_dir(spark, "file-fingerprints")
    prints.write.parquet(location)
    return redelivered_files(
        files.select("file_id", "folder", "path", "modified_at"), spark.read.parquet(location)
    )
