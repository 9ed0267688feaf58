"""Jobs: the ingestion entry point and the reports, each runnable as ``job(spark, tables_dir)``."""
