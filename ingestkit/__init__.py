"""ingestkit: config-driven loads of landed CSV and Parquet files into tables, on Spark.

A dataset spec names a landing folder and a target table.  A run reads the landed files typed by
the target, stamps lineage, writes (replace or append, batch or checkpointed stream), reconciles
row counts, appends an audit row and archives the files it read.  Reports over the audit table,
the landing listing, landed records and type-2 history sit beside the loads.
"""

from __future__ import annotations


def _ship_task_code_by_value() -> None:
    """Functions that run inside Spark tasks travel with the task, so executors need not have
    this package installed."""
    from pyspark import cloudpickle

    import ingestkit.operators.archive as archive
    import ingestkit.sources.footers as footers
    import ingestkit.taskfs as taskfs

    for module in (taskfs, archive, footers):
        cloudpickle.register_pickle_by_value(module)


_ship_task_code_by_value()
