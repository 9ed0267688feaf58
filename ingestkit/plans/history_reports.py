"""Reports over type-2 history: current snapshot, point-in-time view and integrity checks.

History keys are ``(account_no, region_code)``; a null region code is a key value of its own (Spark
groups and partitions nulls together).  "Pick one version per key" is a ``max`` over an ordered
struct, which aggregates partially before the shuffle, so a key with many versions never gathers
its rows in one task.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestkit.functions.columns import timestamp_literal, trim_trailing_spaces
from ingestkit.plans.tables import load

KEY = ("account_no", "region_code")


def current_versions(history: DataFrame, keys=KEY) -> DataFrame:
    """The open version of each key: rows flagged current, latest start, then the greater
    credit limit, then the greater legal name."""
    current = history.where(F.col("iscurrent") == "Y")
    best = current.groupBy(*keys).agg(
        F.max(
            F.struct(
                "effective_start_date", "credit_limit", "legal_name", "status"
            )
        ).alias("v")
    )
    return best.select(
        *keys,
        F.col("v.legal_name").alias("legal_name"),
        F.col("v.status").alias("status"),
        F.col("v.credit_limit").alias("credit_limit"),
        F.col("v.effective_start_date").alias("effective_start_date"),
    )


CURRENT_ACCOUNTS_SQL = """
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY account_no, region_code
                               ORDER BY effective_start_date DESC, credit_limit DESC, legal_name DESC, status DESC) AS k
  FROM account_history WHERE iscurrent = 'Y')
SELECT account_no, region_code, legal_name, status, credit_limit, effective_start_date FROM c WHERE k = 1
"""


def current_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current account snapshot: the open version of each key."""
    return current_versions(load(spark, tables_dir, "account_history"))


POINT_IN_TIME = datetime(2025, 9, 1, tzinfo=timezone.utc)


def versions_at(history: DataFrame, instant: datetime) -> DataFrame:
    """Distinct history rows valid at ``instant`` (start <= instant < end), whatever the flag."""
    t = timestamp_literal(instant)
    valid = history.dropDuplicates().where(
        (F.col("effective_start_date") <= t) & (t < F.col("effective_end_date"))
    )
    return valid.select(
        "account_no", "region_code", "legal_name", "status", "credit_limit",
        "effective_start_date", "effective_end_date",
    )


POINT_IN_TIME_ACCOUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM account_history)
SELECT account_no, region_code, legal_name, status, credit_limit, effective_start_date, effective_end_date
FROM d WHERE effective_start_date <= TIMESTAMPTZ '2025-09-01 00:00:00+00'
         AND TIMESTAMPTZ '2025-09-01 00:00:00+00' < effective_end_date
"""


def point_in_time_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account versions valid at 2025-09-01 00:00 UTC."""
    return versions_at(load(spark, tables_dir, "account_history"), POINT_IN_TIME)


def integrity_problems(history: DataFrame, keys=KEY) -> DataFrame:
    """Keys whose history is broken: not exactly one current version, or consecutive versions
    (by start) that overlap or leave a gap.  A key has a handful of versions, so a window holds them."""
    versions = Window.partitionBy(*keys).orderBy("effective_start_date", "effective_end_date")
    paired = history.dropDuplicates().select(
        *keys, "iscurrent", "effective_start_date", F.lag("effective_end_date").over(versions).alias("prev_end")
    )
    per_key = paired.groupBy(*keys).agg(
        F.count(F.when(F.col("iscurrent") == "Y", 1)).alias("current_versions"),
        F.count(F.when(F.col("effective_start_date") < F.col("prev_end"), 1)).alias("overlaps"),
        F.count(F.when(F.col("effective_start_date") > F.col("prev_end"), 1)).alias("gaps"),
    )
    return per_key.where(
        (F.col("current_versions") != 1) | (F.col("overlaps") > 0) | (F.col("gaps") > 0)
    )


HISTORY_INTEGRITY_CHECK_SQL = """
WITH d AS (SELECT DISTINCT * FROM account_history),
p AS (SELECT *, lag(effective_end_date) OVER (PARTITION BY account_no, region_code
                 ORDER BY effective_start_date, effective_end_date) AS prev_end FROM d),
g AS (SELECT account_no, region_code,
             count(*) FILTER (WHERE iscurrent = 'Y') AS current_versions,
             count(*) FILTER (WHERE effective_start_date < prev_end) AS "overlaps",
             count(*) FILTER (WHERE effective_start_date > prev_end) AS gaps
      FROM p GROUP BY account_no, region_code)
SELECT * FROM g WHERE current_versions <> 1 OR "overlaps" > 0 OR gaps > 0
"""


def history_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose type-2 history is broken."""
    return integrity_problems(load(spark, tables_dir, "account_history"))


def trim_trailing_spaces_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history rows with trailing spaces removed from every string column."""
    return trim_trailing_spaces(load(spark, tables_dir, "account_history"))


TRIM_TRAILING_SPACES_SQL = """
SELECT rtrim(account_no, ' ') AS account_no, rtrim(region_code, ' ') AS region_code,
       rtrim(legal_name, ' ') AS legal_name, rtrim(contact_email, ' ') AS contact_email, credit_limit,
       rtrim(status, ' ') AS status, rtrim(address, ' ') AS address, updated_at, rtrim(env, ' ') AS env,
       dw_load_dttm, rtrim(dlk_created_by, ' ') AS dlk_created_by, dlk_created_time,
       rtrim(dlk_updated_by, ' ') AS dlk_updated_by, dlk_updated_time, rtrim(iscurrent, ' ') AS iscurrent,
       effective_start_date, effective_end_date
FROM account_history
"""
