"""Column-level functions: strict typing, lineage and history stamps, trimming, CSV text."""

from ingestkit.functions.columns import (
    END_OF_TIME,
    HISTORY_COLUMNS,
    LINEAGE_COLUMNS,
    open_record_versions,
    stamp_lineage,
    timestamp_to_date,
    trim_trailing_spaces,
    utc_date,
)
from ingestkit.functions.csvtext import field_count, split_fields, unquote
from ingestkit.functions.parsing import fails_type, strict_cast

__all__ = [
    "END_OF_TIME",
    "HISTORY_COLUMNS",
    "LINEAGE_COLUMNS",
    "fails_type",
    "field_count",
    "open_record_versions",
    "split_fields",
    "stamp_lineage",
    "strict_cast",
    "timestamp_to_date",
    "trim_trailing_spaces",
    "unquote",
    "utc_date",
]
