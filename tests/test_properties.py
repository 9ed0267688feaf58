"""Property tests: CSV dialects round-trip, and any split of rows into deliveries loads the same
rows."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from ingestkit.plans.ingest import ingest
from ingestkit.sources.files import read_csv
from ingestkit.spec import CsvDialect, DatasetSpec
from ingestkit.tables import create_target_table, read_target

SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("text", T.StringType())])
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# text that exercises quoting: delimiters, quotes, backslashes, spaces; never empty
texts = st.text(alphabet=st.sampled_from(list("ab ,|\"\\xyz")), min_size=1, max_size=12)


def write_rows(path: str, rows, dialect: CsvDialect) -> None:
    buf = io.StringIO()
    if dialect.escape == dialect.quote:
        writer = csv.writer(buf, delimiter=dialect.delimiter, quotechar=dialect.quote,
                            doublequote=True, quoting=csv.QUOTE_ALL, lineterminator="\n")
    else:
        writer = csv.writer(buf, delimiter=dialect.delimiter, quotechar=dialect.quote,
                            doublequote=False, escapechar=dialect.escape, quoting=csv.QUOTE_ALL,
                            lineterminator="\n")
    if dialect.header:
        writer.writerow(["id", "text"])
    for r in rows:
        writer.writerow(r)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(buf.getvalue())


@SLOW
@given(
    rows=st.lists(st.tuples(st.integers(-10_000, 10_000), texts), min_size=1, max_size=8),
    delimiter=st.sampled_from([",", "|", ";"]),
    doubled=st.booleans(),
    header=st.booleans(),
)
def test_csv_dialects_round_trip(spark, rows, delimiter, doubled, header):
    dialect = CsvDialect(header=header, delimiter=delimiter, quote='"',
                         escape='"' if doubled else "\\", multiline=doubled)
    folder = f"/tmp/run-prop-{uuid.uuid4().hex}"
    os.makedirs(folder)
    write_rows(f"{folder}/a.csv", rows, dialect)
    got = sorted(tuple(r) for r in read_csv(spark, [f"{folder}/a.csv"], SCHEMA, dialect).collect())
    assert got == sorted(rows)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(cuts=st.lists(st.integers(0, 12), min_size=1, max_size=3))
def test_any_split_into_deliveries_loads_the_same_rows(spark, cuts):
    rows = [(i, f"v{i}") for i in range(12)]
    bounds = sorted(set(cuts)) + [len(rows)]
    base = f"/tmp/run-prop-{uuid.uuid4().hex}"
    tag = uuid.uuid4().hex[:8]
    table = f"p_{tag}.target"
    lineage = [T.StructField(n, T.StringType() if n.endswith("by") or n == "env" else T.TimestampType())
               for n in ("env", "dw_load_dttm", "dlk_created_by", "dlk_created_time", "dlk_updated_by", "dlk_updated_time")]
    create_target_table(spark, table, T.StructType(SCHEMA.fields + lineage), f"{base}/warehouse")
    spec = DatasetSpec(dataset_name="p", file_format="csv", load_type="incremental_load",
                       processing_type="structured_api", source_loc="/landing/p/", archive_loc="/archive/p/",
                       target_table=table, sp_user="svc", created_by="maker", updated_by="fixer")
    start = 0
    for k, end in enumerate(bounds):
        folder = f"{base}/store/landing/p"
        os.makedirs(folder, exist_ok=True)
        write_rows(f"{folder}/d{k}.csv", rows[start:end], CsvDialect())
        clock = dt.datetime(2024, 9, 26, tzinfo=dt.timezone.utc) + dt.timedelta(days=k)
        ingest(spark, spec, storage_root=f"{base}/store", state_root=f"{base}/state",
               audit_table=f"p_{tag}.audit", clock=lambda c=clock: c)
        start = end
    assert sorted((r.id, r.text) for r in read_target(spark, table).collect()) == rows
