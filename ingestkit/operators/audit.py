"""The audit table: one 16-column row per run, failed and rejected runs included."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.spec import DatasetSpec

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("dataset_name", T.StringType(), False),
        T.StructField("execution_status", T.StringType(), False),
        T.StructField("start_time", T.TimestampType(), True),
        T.StructField("end_time", T.TimestampType(), True),
        T.StructField("source_count", T.LongType(), True),
        T.StructField("processed_count", T.LongType(), True),
        T.StructField("target_count", T.LongType(), True),
        T.StructField("source_loc", T.StringType(), True),
        T.StructField("processed_file", T.StringType(), True),
        T.StructField("target_table", T.StringType(), False),
        T.StructField("load_type", T.StringType(), False),
        T.StructField("dlk_created_by", T.StringType(), False),
        T.StructField("dlk_created_time", T.TimestampType(), True),
        T.StructField("dlk_updated_by", T.StringType(), True),
        T.StructField("dlk_updated_time", T.TimestampType(), True),
        T.StructField("config_used", T.StringType(), False),
    ]
)

SUCCESS = "success"
FAILURE = "failure"


def whole_seconds(value: datetime | None) -> datetime | None:
    if value is None:
        return None
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.replace(microsecond=0)


def config_used(spec: DatasetSpec) -> str:
    """The run-config JSON: the run's fixed fields with the dataset's whole config nested."""
    doc: dict[str, Any] = {
        "dataset_name": spec.dataset_name,
        "source_loc": spec.source_loc,
        "target_table": spec.target_table,
        "load_type": spec.load_type,
        "config": spec.config,
    }
    return json.dumps(doc, default=str, sort_keys=True)


def config_snapshot_column(datasets: DataFrame) -> Column:
    """``config_used`` for every row of a config table, as a JSON column (nulls kept)."""
    config = F.struct(*[F.col(f"`{c}`") for c in datasets.columns])
    doc = F.struct(
        F.col("dataset_name"),
        F.col("source_loc"),
        F.col("target_table"),
        F.col("load_type"),
        config.alias("config"),
    )
    return F.to_json(doc, {"ignoreNullFields": "false"})


@dataclass
class RunRecord:
    """What one run reports to the audit table."""

    spec: DatasetSpec
    status: str
    start_time: datetime
    end_time: datetime | None = None
    source_count: int | None = None
    processed_count: int | None = None
    target_count: int | None = None
    processed_file: str | None = None

    def as_row(self) -> tuple:
        end = whole_seconds(self.end_time)
        return (
            self.spec.dataset_name,
            self.status,
            whole_seconds(self.start_time),
            end,
            self.source_count,
            self.processed_count,
            self.target_count,
            self.spec.source_loc,
            self.processed_file,
            self.spec.target_table or "",
            self.spec.load_type or "",
            self.spec.created_by,
            end,
            self.spec.updated_by,
            end,
            config_used(self.spec),
        )


def audit_frame(spark: SparkSession, records: list[RunRecord]) -> DataFrame:
    return spark.createDataFrame([r.as_row() for r in records], AUDIT_SCHEMA)


def ensure_audit_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create the audit table if it does not exist (a plain append-only Parquet table)."""
    if spark.catalog.tableExists(table):
        return
    from ingestkit.storage import shared_work_dir
    from ingestkit.tables import ensure_database

    location = location or f"{shared_work_dir(spark)}/ingestkit-tables/{table}"
    ensure_database(spark, table, location)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in AUDIT_SCHEMA.fields)
    loc = f" LOCATION '{location}'"
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet{loc}")


def append_audit(spark: SparkSession, table: str, records: list[RunRecord]) -> DataFrame:
    """Append run records to the audit table and return them as a DataFrame."""
    rows = audit_frame(spark, records)
    columns = spark.table(table).columns
    rows.select(*columns).write.insertInto(table)
    spark.catalog.refreshTable(table)
    return audit_frame(spark, records)
