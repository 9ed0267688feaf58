"""Sources: landing manifests, typed CSV and Parquet readers, target tables."""

from ingestkit.sources.files import (
    FILE_COLUMN,
    file_name_of,
    infer_parquet_schema,
    read_csv,
    csv_records,
    number_lines,
    read_lines,
    read_parquet,
    read_parquet_merged,
)
from ingestkit.sources.footers import file_schemas, schema_drift
from ingestkit.sources.manifest import (
    classify_listing,
    is_data_file,
    landing_manifest,
    non_data_kind,
    processed_file_text,
)
from ingestkit.tables import read_target

__all__ = [
    "FILE_COLUMN",
    "classify_listing",
    "file_name_of",
    "file_schemas",
    "number_lines",
    "read_lines",
    "schema_drift",
    "infer_parquet_schema",
    "is_data_file",
    "landing_manifest",
    "non_data_kind",
    "processed_file_text",
    "read_csv",
    "csv_records",
    "read_parquet",
    "read_parquet_merged",
    "read_target",
]
