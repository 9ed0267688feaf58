"""Run configured loads from the command line.

    python -m ingestkit --config /config/datasets.parquet --dataset consignments \
        --storage-root s3a://landing-bucket

Without ``--dataset`` every configured dataset runs in turn.  The audit rows of the runs are
printed.  The Spark session comes from the environment (``spark-submit`` settings or defaults).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ingestkit.plans.ingest import AUDIT_TABLE, ingest_all, select_and_ingest
from ingestkit.spec import specs_from_table


def create_missing_targets(spark, specs, target_columns, warehouse: str | None) -> list[str]:
    """Create every target a spec names that the catalog lacks, typed as the listing says."""
    from ingestkit.storage import shared_work_dir
    from ingestkit.tables import create_target_table, schema_from_columns, table_exists

    base = (warehouse or f"{shared_work_dir(spark)}/ingestkit-tables").rstrip("/")
    made = []
    for spec in specs:
        if not spec.target_table or table_exists(spark, spec.target_table):
            continue
        schema = schema_from_columns(target_columns, spec.target_table)
        if schema.fields:
            create_target_table(spark, spec.target_table, schema, f"{base}/{spec.target_table}")
            made.append(spec.target_table)
    return made


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ingestkit", description=__doc__.splitlines()[0])
    parser.add_argument("--config", required=True, help="Parquet table of dataset configs")
    parser.add_argument("--dataset", help="run only this dataset")
    parser.add_argument("--storage-root", default="", help="prefix of the landing and archive paths")
    parser.add_argument("--state-root", default=None, help="folder for run state (default: under spark.checkpoint.dir)")
    parser.add_argument("--audit-table", default=AUDIT_TABLE)
    parser.add_argument("--max-files", type=int, default=None, help="files per micro-batch of discovery loads")
    parser.add_argument("--target-columns", default=None,
                        help="Parquet listing of target schemas; missing targets are created from it")
    parser.add_argument("--warehouse", default=None, help="folder for targets created from --target-columns")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("ingestkit").getOrCreate()
    specs = specs_from_table(spark.read.parquet(args.config))
    if args.target_columns:
        create_missing_targets(spark, specs.values(), spark.read.parquet(args.target_columns), args.warehouse)
    options = dict(
        storage_root=args.storage_root,
        state_root=args.state_root,
        audit_table=args.audit_table,
        max_files=args.max_files,
    )
    if args.dataset:
        rows = select_and_ingest(spark, specs, args.dataset, **options)
    else:
        rows = ingest_all(spark, list(specs.values()), **options)
    rows.show(truncate=False, vertical=True)


if __name__ == "__main__":
    main()
