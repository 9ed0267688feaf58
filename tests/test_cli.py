"""The command line runs a configured dataset end to end."""

from __future__ import annotations

import os

from ingestkit.__main__ import main


def test_command_line_loads_a_configured_dataset(spark, scratch, capsys):
    config = spark.createDataFrame(
        [("cli_ds", "csv", "full_load", "structured_api", "/landing/cli/", "/archive/cli/", "cli_db.target",
          None, None, None, None, None, None, None, None, "1 day", "maker", "fixer", "svc", "prod")],
        "dataset_name string, file_format string, load_type string, processing_type string, source_loc string, "
        "archive_loc string, target_table string, header string, delimiter string, quote string, "
        "escape_character string, multiline string, compression string, trim_columns string, "
        "primary_key array<string>, time_between_consecutive_runs string, created_by string, "
        "updated_by string, sp_user string, env string",
    )
    config.write.parquet(f"{scratch}/datasets.parquet")
    listing = [("cli_db.target", i + 1, name, kind, True) for i, (name, kind) in enumerate(
        [("id", "int"), ("v", "string"), ("env", "string"), ("dw_load_dttm", "timestamp"),
         ("dlk_created_by", "string"), ("dlk_created_time", "timestamp"), ("dlk_updated_by", "string"),
         ("dlk_updated_time", "timestamp")])]
    spark.createDataFrame(listing, "table_name string, position int, column_name string, data_type string, "
                                   "nullable boolean").write.parquet(f"{scratch}/target_columns.parquet")
    os.makedirs(f"{scratch}/store/landing/cli")
    with open(f"{scratch}/store/landing/cli/a.csv", "w") as fh:
        fh.write("1,a\n2,b\n")
    main([
        "--config", f"{scratch}/datasets.parquet", "--dataset", "cli_ds",
        "--storage-root", f"{scratch}/store", "--state-root", f"{scratch}/state",
        "--target-columns", f"{scratch}/target_columns.parquet", "--warehouse", f"{scratch}/warehouse",
        "--audit-table", "cli_db.audit",
    ])
    assert "success" in capsys.readouterr().out
    assert spark.table("cli_db.target").count() == 2
    assert os.listdir(f"{scratch}/store/landing/cli") == []
