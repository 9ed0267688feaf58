"""Dataset specifications: one frozen value describes one landing folder and its target.

A run is driven by a :class:`DatasetSpec`.  Specs come from a config table (one row per dataset)
and are validated before anything is read, so an unknown format or load mode fails fast instead of
falling through to a default path.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field, replace
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame

FILE_FORMATS = ("csv", "parquet")
LOAD_TYPES = ("full_load", "incremental_load")
PROCESSING_TYPES = ("structured_api", "structured_streaming", "auto_loader")

# Names of landing files a load reads, by format.  Anything else in the folder (markers, notes,
# checkpoints, sidecars) is never read or archived.
DATA_SUFFIXES = {
    "csv": (".csv", ".txt", ".tsv", ".csv.gz"),
    "parquet": (".parquet",),
}


class ConfigError(ValueError):
    """Raised when a dataset spec names an unknown format, load type or processing type."""


@dataclass(frozen=True)
class CsvDialect:
    """CSV reader settings.  The defaults apply wherever a dataset leaves an option unset."""

    header: bool = False
    delimiter: str = ","
    quote: str = '"'
    escape: str = "\\"
    multiline: bool = False

    def reader_options(self) -> dict[str, str]:
        return {
            "header": str(self.header).lower(),
            "sep": self.delimiter,
            "quote": self.quote,
            "escape": self.escape,
            "multiLine": str(self.multiline).lower(),
            "mode": "PERMISSIVE",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "encoding": "UTF-8",
        }


def _flag(value: Any, default: bool) -> bool:
    if value is None:
        return default
    if isinstance(value, bool):
        return value
    return str(value).strip().lower() in ("true", "yes", "y", "1")


def _text(value: Any, default: str) -> str:
    return default if value is None or value == "" else str(value)


@dataclass(frozen=True)
class DatasetSpec:
    """Everything one ingestion run needs to know about a dataset."""

    dataset_name: str
    file_format: str
    load_type: str
    processing_type: str
    source_loc: str
    archive_loc: str
    target_table: str
    dialect: CsvDialect = field(default_factory=CsvDialect)
    trim_columns: bool = False
    primary_key: tuple[str, ...] = ()
    time_between_runs: str | None = None
    created_by: str = ""
    updated_by: str = ""
    sp_user: str = ""
    env: str = ""
    config: dict[str, Any] = field(default_factory=dict, compare=False, hash=False)

    def __post_init__(self) -> None:
        """Folders end in a slash, whether or not the config writes one."""
        if self.source_loc and not self.source_loc.endswith("/") and not self.is_single_file:
            object.__setattr__(self, "source_loc", self.source_loc + "/")
        if self.archive_loc and not self.archive_loc.endswith("/"):
            object.__setattr__(self, "archive_loc", self.archive_loc + "/")

    @classmethod
    def from_config(cls, row: dict[str, Any]) -> "DatasetSpec":
        """Build a spec from one config row.  Null CSV options mean "use the default"."""
        defaults = CsvDialect()
        dialect = CsvDialect(
            header=_flag(row.get("header"), defaults.header),
            delimiter=_text(row.get("delimiter"), defaults.delimiter),
            quote=_text(row.get("quote"), defaults.quote),
            escape=_text(row.get("escape_character"), defaults.escape),
            multiline=_flag(row.get("multiline"), defaults.multiline),
        )
        keys = row.get("primary_key")
        return cls(
            dataset_name=row["dataset_name"],
            file_format=row.get("file_format"),
            load_type=row.get("load_type"),
            processing_type=row.get("processing_type"),
            source_loc=row.get("source_loc"),
            archive_loc=row.get("archive_loc"),
            target_table=row.get("target_table"),
            dialect=dialect,
            trim_columns=_flag(row.get("trim_columns"), False),
            primary_key=tuple(k.strip() for k in keys) if keys is not None else (),
            time_between_runs=row.get("time_between_consecutive_runs"),
            created_by=row.get("created_by") or "",
            updated_by=row.get("updated_by") or "",
            sp_user=row.get("sp_user") or "",
            env=row.get("env") or "",
            config=dict(row),
        )

    def problems(self) -> list[str]:
        """Names of the settings that make this spec unrunnable (empty when valid)."""
        found = []
        if self.file_format not in FILE_FORMATS:
            found.append("file_format")
        if self.load_type not in LOAD_TYPES:
            found.append("load_type")
        if self.processing_type not in PROCESSING_TYPES:
            found.append("processing_type")
        return found

    def validate(self) -> "DatasetSpec":
        bad = self.problems()
        if bad:
            raise ConfigError(
                f"dataset {self.dataset_name!r}: unsupported "
                + ", ".join(f"{k}={getattr(self, k)!r}" for k in bad)
            )
        return self

    @property
    def data_suffixes(self) -> tuple[str, ...]:
        return DATA_SUFFIXES.get(self.file_format, ())

    @property
    def is_single_file(self) -> bool:
        """A source location whose last segment has a dot names one file, not a folder."""
        last = self.source_loc.rstrip("/").rsplit("/", 1)[-1]
        return not self.source_loc.endswith("/") and "." in last

    def with_options(self, **changes: Any) -> "DatasetSpec":
        return replace(self, **changes)

    def config_json(self) -> str:
        return json.dumps(self.config, default=str, sort_keys=True)


def specs_from_table(datasets: DataFrame) -> dict[str, DatasetSpec]:
    """Read the dataset config table.  It holds one small row per dataset, so it is collected."""
    rows = [r.asDict(recursive=True) for r in datasets.collect()]
    return {r["dataset_name"]: DatasetSpec.from_config(r) for r in rows}


_INTERVAL = re.compile(r"^\s*(\d+)\s*(minute|minutes|hour|hours|day|days)\s*$", re.IGNORECASE)


def parse_interval(text: str | None) -> timedelta | None:
    """Parse ``'<n> minutes|hour(s)|day(s)'``; anything else gives ``None``."""
    if text is None:
        return None
    m = _INTERVAL.match(text)
    if not m:
        return None
    n, unit = int(m.group(1)), m.group(2).lower()
    if unit.startswith("minute"):
        return timedelta(minutes=n)
    if unit.startswith("hour"):
        return timedelta(hours=n)
    return timedelta(days=n)
