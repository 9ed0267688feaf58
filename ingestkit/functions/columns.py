"""Column transforms applied to every loaded batch: lineage, trimming, date narrowing, history.

Each is a ``DataFrame -> DataFrame`` function built from one projection, so batch and streaming
loads share them and Catalyst folds them into the scan's stage.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lineage columns stamped on every loaded row, in this order.
LINEAGE_COLUMNS = (
    "env",
    "dw_load_dttm",
    "dlk_created_by",
    "dlk_created_time",
    "dlk_updated_by",
    "dlk_updated_time",
)

# Type-2 history columns of an open record version, in this order.
HISTORY_COLUMNS = ("iscurrent", "effective_start_date", "effective_end_date")

# The effective end of an open record version.
END_OF_TIME = "9999-12-31 23:59:59"

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def timestamp_literal(value: datetime) -> Column:
    """A TIMESTAMP literal for an aware datetime (naive values are taken as UTC)."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = (value - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def end_of_time() -> Column:
    return F.to_timestamp(F.lit(END_OF_TIME + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


def stamp_lineage(df: DataFrame, user: str, now: datetime) -> DataFrame:
    """Add or replace the six lineage columns, in order.

    ``env`` and the two user columns hold the service user; the three times hold the run clock.
    A column of one of these names already in ``df`` is replaced where it stands.
    """
    when = timestamp_literal(now)
    values = {
        "env": F.lit(user).cast("string"),
        "dw_load_dttm": when,
        "dlk_created_by": F.lit(user).cast("string"),
        "dlk_created_time": when,
        "dlk_updated_by": F.lit(user).cast("string"),
        "dlk_updated_time": when,
    }
    return df.withColumns(values)


def trim_trailing_spaces(df: DataFrame) -> DataFrame:
    """Remove trailing U+0020 from every top-level string column; other characters stay.

    Spark's ``rtrim`` removes the space character only, so tabs and line breaks survive.
    """
    return df.select(
        *[
            F.rtrim(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def timestamp_to_date(df: DataFrame, target: T.StructType) -> DataFrame:
    """Narrow timestamp columns to dates where the target column of the same name is a DATE.

    Names pair ignoring case.  A zoned timestamp becomes its UTC calendar date; a timestamp
    without zone keeps its wall-clock date.  Other columns pass unchanged.
    """
    target_types = {f.name.lower(): f.dataType for f in target.fields}
    cols = []
    for f in df.schema.fields:
        want = target_types.get(f.name.lower())
        if isinstance(want, T.DateType) and isinstance(f.dataType, T.TimestampType):
            cols.append(utc_date(F.col(f.name)).alias(f.name))
        elif isinstance(want, T.DateType) and isinstance(f.dataType, T.TimestampNTZType):
            cols.append(F.to_date(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def open_record_versions(df: DataFrame, now: datetime) -> DataFrame:
    """Mark rows as open type-2 versions: ``iscurrent='Y'``, start = now in whole seconds,
    end = the end of time."""
    start = timestamp_literal(now.replace(microsecond=0))
    return df.withColumns(
        {
            "iscurrent": F.lit("Y"),
            "effective_start_date": start,
            "effective_end_date": end_of_time(),
        }
    )
