"""Reports over landed scan records: repeats, latest versions, lateness, volumes, profiles.

The scan table is the largest landed table and one shipper account holds about a tenth of it,
so nothing here groups or partitions by account.  Row picks are ``max`` over ordered structs
(partial aggregation before the shuffle); exact-duplicate removal groups by whole rows; the hot
account is found with one aggregate and used as a scalar.  Lookups of the file listing go through
:func:`ingestkit.operators.sizing.join_lookup`: broadcast when a count proves the listing small,
salted otherwise, so a file holding a large share of the rows never lands in one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.functions.columns import utc_date
from ingestkit.operators.sequence import join_on
from ingestkit.operators.sizing import join_lookup
from ingestkit.plans.tables import load
from ingestkit.storage import new_run_dir

MICROS_PER_HOUR = 3_600_000_000


def scan_columns(scans: DataFrame) -> list[str]:
    return [c for c in scans.columns if c != "file_id"]


# ---------------------------------------------------------------- exact repeats

DEDUPE_OUTPUT = [
    "scan_uid", "parcel_no", "shipper_account", "hub_code", "scan_type", "scanned_at", "weight_kg",
    "dims", "tags", "temperature_c", "note", "scan_date", "device_id",
]


def repeated_rows(scans: DataFrame) -> DataFrame:
    """One row per distinct scan row (all columns but file_id, nulls equal) with its copies."""
    cols = scan_columns(scans)
    return scans.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_repeated_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan rows with exact repeats removed, across files, with their copy counts."""
    return repeated_rows(load(spark, tables_dir, "hub_scans")).select(*DEDUPE_OUTPUT, "copies")


DEDUPE_REPEATED_SCANS_SQL = """
SELECT scan_uid, parcel_no, shipper_account, hub_code, scan_type, scanned_at, weight_kg, dims, tags,
       temperature_c, note, scan_date, device_id, count(*) AS copies
FROM hub_scans
GROUP BY ALL
"""


# ---------------------------------------------------------------- latest version per uid

LAST_TIES = ("parcel_no", "shipper_account", "hub_code", "scan_type")


def latest_per_uid(scans: DataFrame, landing: DataFrame, last_ties: tuple[str, ...] = LAST_TIES) -> DataFrame:
    """One row per scan_uid: the version from the latest-arriving file (ties: greater path);
    within a file, the latest scanned_at, then the greatest weight (nulls last), then the greatest
    values of ``last_ties``, the rest of the columns in the order that decides."""
    files = landing.select("file_id", "modified_at", F.col("path").alias("file_path"))
    joined = join_lookup(scans, files, "file_id")
    pick = F.max(
        F.struct(
            "modified_at", "file_path", "scanned_at", "weight_kg", *last_ties
        )
    ).alias("v")
    best = joined.groupBy("scan_uid").agg(pick)
    return best.select(
        "scan_uid",
        *[F.col(f"v.{c}").alias(c) for c in
          ("parcel_no", "shipper_account", "hub_code", "scan_type", "scanned_at", "weight_kg", "file_path")],
    )


LATEST_SCAN_PER_UID_SQL = """
WITH j AS (SELECT s.*, l.modified_at, l.path AS file_path FROM hub_scans s JOIN landing_files l USING (file_id)),
k AS (SELECT *, row_number() OVER (PARTITION BY scan_uid ORDER BY modified_at DESC, file_path DESC,
             scanned_at DESC, weight_kg DESC NULLS LAST, parcel_no DESC, shipper_account DESC,
             hub_code DESC, scan_type DESC) AS r FROM j)
SELECT scan_uid, parcel_no, shipper_account, hub_code, scan_type, scanned_at, weight_kg, file_path
FROM k WHERE r = 1
"""


def latest_scan_per_uid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep one row per scan_uid: the version from the latest-arriving file."""
    return latest_per_uid(load(spark, tables_dir, "hub_scans"), load(spark, tables_dir, "landing_files"))


# ---------------------------------------------------------------- late rows

def late_rows(scans: DataFrame, landing: DataFrame, min_lag_hours: int = 24) -> DataFrame:
    """Per (file, UTC scan date): rows scanned more than ``min_lag_hours`` before the file
    landed, and the greatest lag in whole hours."""
    files = landing.select("file_id", "modified_at", "path")
    lag = F.unix_micros("modified_at") - F.unix_micros("scanned_at")
    late = (
        join_lookup(scans.select("file_id", "scanned_at", "scan_date"), files, "file_id")
        .withColumn("lag", lag)
        .where(F.col("lag") > F.lit(min_lag_hours * MICROS_PER_HOUR))
    )
    return late.groupBy("path", utc_date(F.col("scan_date")).alias("scan_date")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.floor(F.max("lag") / F.lit(MICROS_PER_HOUR)).cast("bigint").alias("max_lag_hours"),
    )


LATE_SCAN_ROWS_SQL = """
WITH j AS (SELECT l.path, s.scan_date, epoch_us(l.modified_at) - epoch_us(s.scanned_at) AS lag
           FROM hub_scans s JOIN landing_files l USING (file_id))
SELECT path, CAST(timezone('UTC', scan_date) AS DATE) AS scan_date, count(*) AS late_rows,
       floor(max(lag) / 3600000000)::BIGINT AS max_lag_hours
FROM j WHERE lag > 24 * 3600000000 GROUP BY 1, 2
"""


def late_scan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan rows recorded more than a day before their file landed."""
    return late_rows(load(spark, tables_dir, "hub_scans"), load(spark, tables_dir, "landing_files"))


# ---------------------------------------------------------------- volume by hub and day

def volume_by_hub_day(scans: DataFrame) -> DataFrame:
    """Scans, distinct parcels and the hot account's share per (hub, UTC day), repeats once.

    Whole rows are compared once, into counts per hub, day and account.  These are stored, for they
    tell the hot account (ties: the smallest) as well as the volumes.  Repeats do not change which
    parcels there are, so parcels are counted from the rows as they came.
    """
    day = utc_date(F.col("scanned_at")).alias("day")
    location = new_run_dir(scans.sparkSession, "scan-counts")
    distinct = scans.drop("file_id").dropDuplicates()
    distinct.groupBy("hub_code", day, "shipper_account").agg(F.count(F.lit(1)).alias("scans")).write.parquet(location)
    counts = scans.sparkSession.read.parquet(location)
    hot = (
        counts.groupBy("shipper_account").agg(F.sum("scans").alias("scans"))
        .orderBy(F.desc("scans"), F.asc("shipper_account")).first()
    )
    hot_scans = F.sum(F.when(F.col("shipper_account") == F.lit(hot and hot["shipper_account"]), F.col("scans")))
    volumes = counts.groupBy("hub_code", "day").agg(
        F.sum("scans").alias("scans"), (F.coalesce(hot_scans, F.lit(0)) / F.sum("scans")).alias("hot_share")
    )
    parcels = scans.groupBy("hub_code", day).agg(F.countDistinct("parcel_no").alias("parcels"))
    return join_on(volumes, parcels, ["hub_code", "day"]).select("hub_code", "day", "scans", "parcels", "hot_share")


SCAN_VOLUME_BY_HUB_DAY_SQL = """
WITH d AS (SELECT DISTINCT * EXCLUDE (file_id) FROM hub_scans),
h AS (SELECT shipper_account FROM d GROUP BY 1 ORDER BY count(*) DESC, shipper_account LIMIT 1)
SELECT hub_code, CAST(timezone('UTC', scanned_at) AS DATE) AS day, count(*) AS scans,
       count(DISTINCT parcel_no) AS parcels,
       count(*) FILTER (WHERE shipper_account = (SELECT shipper_account FROM h)) / count(*) AS hot_share
FROM d GROUP BY 1, 2
"""


def scan_volume_by_hub_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scans per hub and UTC day after dropping exact repeats, with the hot account's share."""
    return volume_by_hub_day(load(spark, tables_dir, "hub_scans"))


# ---------------------------------------------------------------- column profiles

def null_profile(df: DataFrame) -> DataFrame:
    """Rows, nulls and blank strings per column, in one pass over the table."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n_{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count(F.when(c.rlike(r"^\s*$"), 1)).alias(f"b_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b_{f.name}"))
    totals = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col("_rows").alias("rows"),
                F.col(f"n_{f.name}").alias("nulls"),
                F.col(f"b_{f.name}").alias("blanks"),
            )
            for f in df.schema.fields
        ]
    )
    return totals.select(F.inline(entries))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and blank counts per column of the scan table."""
    return null_profile(load(spark, tables_dir, "hub_scans"))


def distinct_profile(df: DataFrame, log2_size: int = 14, exact_below: int = 1000) -> DataFrame:
    """Approximate distinct non-null counts per top-level scalar column.

    One pass keeps a HyperLogLog sketch of ``2 ** log2_size`` registers per column (about 1% error);
    only sketches are shuffled.  Columns whose estimate is small are then counted exactly from value
    sets, which the small estimate bounds.
    """
    scalar = [
        f.name for f in df.schema.fields
        if not isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))
    ]

    def sketch(name: str) -> Column:
        value = F.col(f"`{name}`")
        return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), F.lit(log2_size))

    # one number per column comes to Spark's driver, which decides what to count exactly
    counts = dict(zip(scalar, df.agg(*[F.hll_sketch_estimate(sketch(c)) for c in scalar]).first(), strict=True))
    small = [c for c in scalar if counts[c] < exact_below * 2]
    if small:
        exact = df.agg(*[F.size(F.collect_set(f"`{c}`")) for c in small]).first()
        counts |= dict(zip(small, exact, strict=True))
    return df.sparkSession.createDataFrame(list(counts.items()), "column_name string, approx_distinct bigint")


def column_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct counts per scalar column of the scan table."""
    return distinct_profile(load(spark, tables_dir, "hub_scans"))


# ---------------------------------------------------------------- key violations

def key_violations(rows: DataFrame, key: str, ignore: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """Key values occurring more than once, with how many distinct row versions they have."""
    cols = [c for c in rows.columns if c not in ignore]
    version = F.struct(*[F.col(f"`{c}`") for c in cols])
    return (
        rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(version).alias("distinct_versions"))
        .where(F.col("rows") > 1)
    )


PRIMARY_KEY_VIOLATIONS_SQL = """
WITH s AS (SELECT h.* FROM hub_scans h JOIN landing_files l USING (file_id)
           WHERE l.folder = '/landing/hub_scans/' AND l.name LIKE '%.parquet'
             AND NOT (l.name LIKE '\\_%' ESCAPE '\\' OR l.name LIKE '.%') AND l.path NOT LIKE '%checkpoint%'),
v AS (SELECT scan_uid, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (file_id) FROM s) GROUP BY scan_uid)
SELECT s.scan_uid, count(*) AS rows, any_value(v.n) AS distinct_versions
FROM s JOIN v USING (scan_uid) GROUP BY s.scan_uid HAVING count(*) > 1
"""


def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """scan_uid values that occur more than once among the scan folder's data files."""
    from ingestkit.plans.landing_reports import data_files

    files = data_files(load(spark, tables_dir, "landing_files"), load(spark, tables_dir, "datasets"))
    files = files.where(F.col("folder") == "/landing/hub_scans/").select("file_id")
    scans = join_lookup(load(spark, tables_dir, "hub_scans"), files, "file_id", "left_semi")
    return key_violations(scans, "scan_uid")


# ---------------------------------------------------------------- lineage and dates

LINEAGE_OUTPUT = [
    "scan_uid", "parcel_no", "shipper_account", "hub_code", "scan_type", "scanned_at", "weight_kg",
    "dims", "tags", "temperature_c", "note", "file_id", "device_id", "scan_date",
]

# Fixed inputs of the stamping reports: the service user of the scan datasets and the run clock.
STAMP_USER = "svc_ingest_prod"
STAMP_CLOCK = "2024-09-26T17:00:00+00:00"


def lineage_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scan rows stamped with the six lineage columns (user and clock as above)."""
    from datetime import datetime

    from ingestkit.functions.columns import stamp_lineage

    scans = load(spark, tables_dir, "hub_scans").select(*LINEAGE_OUTPUT)
    return stamp_lineage(scans, STAMP_USER, datetime.fromisoformat(STAMP_CLOCK))


def timestamp_to_date_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan rows with timestamp columns narrowed where raw.hub_scan types them as DATE."""
    from ingestkit.functions.columns import timestamp_to_date
    from ingestkit.tables import schema_from_columns

    target = schema_from_columns(load(spark, tables_dir, "target_columns"), "raw.hub_scan")
    scans = load(spark, tables_dir, "hub_scans")
    return timestamp_to_date(scans, target).select("file_id", "scan_uid", "scanned_at", "scan_date")


TIMESTAMP_TO_DATE_SQL = """
SELECT file_id, scan_uid, scanned_at, CAST(timezone('UTC', scan_date) AS DATE) AS scan_date FROM hub_scans
"""
