"""Validation of the dataset config, and the run-config JSON stored in audit rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.operators.audit import config_snapshot_column
from ingestkit.plans.tables import load
from ingestkit.spec import FILE_FORMATS, LOAD_TYPES, PROCESSING_TYPES


def config_problems(datasets: DataFrame, target_columns: DataFrame) -> DataFrame:
    """One row per (dataset, problem): unknown format, load type or processing type, a target
    missing from the schema listing, or a primary key (white space removed) not in the target.
    Values compare exactly."""
    targets = target_columns.select(F.col("table_name").alias("target_table")).distinct()
    columns = target_columns.select(
        F.col("table_name").alias("target_table"), F.col("column_name").alias("key")
    ).distinct()
    simple = datasets.select(
        "dataset_name",
        F.array_compact(
            F.array(
                F.when(~F.col("file_format").isin(*FILE_FORMATS) | F.col("file_format").isNull(), "file_format"),
                F.when(~F.col("load_type").isin(*LOAD_TYPES) | F.col("load_type").isNull(), "load_type"),
                F.when(
                    ~F.col("processing_type").isin(*PROCESSING_TYPES) | F.col("processing_type").isNull(),
                    "processing_type",
                ),
            )
        ).alias("p"),
    ).select("dataset_name", F.explode("p").alias("problem"))
    missing = (
        datasets.select("dataset_name", "target_table")
        .join(targets, "target_table", "left_anti")
        .select("dataset_name", F.lit("target_missing").alias("problem"))
    )
    keys = datasets.select(
        "dataset_name", "target_table",
        F.explode(F.col("primary_key")).alias("raw_key"),
    ).withColumn("key", F.regexp_replace("raw_key", r"\s+", ""))
    bad_keys = (
        keys.join(columns, ["target_table", "key"], "left_anti")
        .select("dataset_name", F.lit("key_not_in_target").alias("problem"))
    )
    return simple.unionByName(missing).unionByName(bad_keys).distinct()


CONFIG_VALIDATION_SQL = """
WITH tc AS (SELECT DISTINCT table_name, column_name FROM target_columns),
p AS (
  SELECT dataset_name, 'file_format' AS problem FROM datasets WHERE file_format IS NULL OR file_format NOT IN ('csv', 'parquet')
  UNION SELECT dataset_name, 'load_type' FROM datasets WHERE load_type IS NULL OR load_type NOT IN ('full_load', 'incremental_load')
  UNION SELECT dataset_name, 'processing_type' FROM datasets
        WHERE processing_type IS NULL OR processing_type NOT IN ('structured_api', 'structured_streaming', 'auto_loader')
  UNION SELECT dataset_name, 'target_missing' FROM datasets WHERE target_table NOT IN (SELECT table_name FROM tc)
  UNION SELECT d.dataset_name, 'key_not_in_target'
        FROM (SELECT dataset_name, target_table, regexp_replace(unnest(primary_key), '\\s+', '', 'g') AS key FROM datasets) d
        WHERE NOT EXISTS (SELECT 1 FROM tc WHERE tc.table_name = d.target_table AND tc.column_name = d.key))
SELECT DISTINCT dataset_name, problem FROM p
"""


def config_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every problem of every dataset config, before any run."""
    return config_problems(load(spark, tables_dir, "datasets"), load(spark, tables_dir, "target_columns"))


def config_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run-config JSON each dataset's audit rows carry."""
    datasets = load(spark, tables_dir, "datasets")
    return datasets.select("dataset_name", config_snapshot_column(datasets).alias("config_used"))
