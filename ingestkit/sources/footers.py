"""Per-file Parquet schemas, read from the files' footers on the executors.

Spark reads one merged schema for a whole scan.  To report how each landed file differs from its
target, the footers are read file by file in a ``mapInPandas`` task over the manifest, so a folder
of many files is profiled in parallel and no row data is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.taskfs import task_filesystem

FOOTER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("columns", T.ArrayType(T.StringType()), True),
        T.StructField("types", T.ArrayType(T.StringType()), True),
    ]
)


def arrow_type_ddl(t) -> str:
    """Spark DDL type name of an Arrow type, for comparison with a table schema."""
    import pyarrow as pa

    if pa.types.is_timestamp(t):
        return "timestamp" if t.tz is not None else "timestamp_ntz"
    if pa.types.is_date(t):
        return "date"
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_boolean(t):
        return "boolean"
    if pa.types.is_int8(t):
        return "tinyint"
    if pa.types.is_int16(t):
        return "smallint"
    if pa.types.is_int32(t):
        return "int"
    if pa.types.is_int64(t):
        return "bigint"
    if pa.types.is_float32(t):
        return "float"
    if pa.types.is_float64(t):
        return "double"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    if pa.types.is_binary(t) or pa.types.is_large_binary(t):
        return "binary"
    if pa.types.is_list(t) or pa.types.is_large_list(t):
        return f"array<{arrow_type_ddl(t.value_type)}>"
    if pa.types.is_struct(t):
        return "struct<" + ",".join(f"{f.name}:{arrow_type_ddl(f.type)}" for f in t) + ">"
    if pa.types.is_map(t):
        return f"map<{arrow_type_ddl(t.key_type)},{arrow_type_ddl(t.item_type)}>"
    return str(t)


def _read_footers(batches):
    import pandas as pd
    import pyarrow.parquet as pq

    for pdf in batches:
        cols, types = [], []
        for p, size in zip(pdf["file_path"], pdf["size_bytes"]):
            if size == 0:
                cols.append([])
                types.append([])
                continue
            fs, local = task_filesystem(p)
            with fs.open_input_file(local) as fh:
                schema = pq.read_schema(fh)
            cols.append(list(schema.names))
            types.append([arrow_type_ddl(f.type) for f in schema])
        yield pd.DataFrame({"path": pdf["path"], "columns": cols, "types": types})


def file_schemas(manifest: DataFrame) -> DataFrame:
    """One row per manifest file: its column names and Spark types, in file order."""
    spark = manifest.sparkSession
    spread = manifest.select("path", "file_path", "size_bytes").repartition(
        spark.sparkContext.defaultParallelism
    )
    return spread.mapInPandas(_read_footers, FOOTER_SCHEMA)


def schema_drift(file_cols: DataFrame, target: T.StructType) -> DataFrame:
    """Per file: target columns it lacks, columns the target lacks, and shared columns whose type
    differs, each sorted by name."""
    names = F.array(*[F.lit(f.name) for f in target.fields])
    wanted = F.map_from_arrays(names, F.array(*[F.lit(f.dataType.simpleString()) for f in target.fields]))
    have = F.map_from_arrays(F.col("columns"), F.col("types"))
    return file_cols.select(
        "path",
        F.array_sort(F.array_except(names, F.col("columns"))).alias("missing"),
        F.array_sort(F.array_except(F.col("columns"), names)).alias("extra"),
        F.array_sort(
            F.filter(
                F.array_intersect(names, F.col("columns")),
                lambda c: F.element_at(wanted, c) != F.element_at(have, c),
            )
        ).alias("type_mismatch"),
    )
