"""How long parcels travel between hubs, from the order of their scans.

Neither a parcel with very many scans nor a busy pair of hubs gathers in one task: scans are put in
order a day at a time, travel times an hour at a time (:mod:`ingestkit.operators.sequence`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.operators.sequence import SEQ, number_rows, with_previous
from ingestkit.plans.scan_reports import MICROS_PER_HOUR, latest_per_uid
from ingestkit.plans.tables import load
from ingestkit.storage import new_run_dir

PAIR = ["from_hub", "to_hub"]


def legs(scans: DataFrame) -> DataFrame:
    """(from_hub, to_hub, parcel_no, micros) for neighbouring scans of a parcel at different hubs.

    Scans without a hub or a time are left out; ``scans`` has one row per scan_uid.
    """
    placed = scans.where("hub_code is not null and scanned_at is not null").select("parcel_no", "scan_uid", "hub_code", "scanned_at")
    ordered = number_rows(placed, ["parcel_no"], ["scanned_at", "scan_uid"], F.date_trunc("day", "scanned_at"))
    moves = with_previous(ordered, ["parcel_no"], ["hub_code", "scanned_at"]).where("has_prev and prev_hub_code <> hub_code")
    return moves.select(
        F.col("prev_hub_code").alias("from_hub"), F.col("hub_code").alias("to_hub"), "parcel_no",
        (F.unix_micros("scanned_at") - F.unix_micros("prev_scanned_at")).alias("micros"),
    )


def transit_times(moves: DataFrame) -> DataFrame:
    """Legs, distinct parcels and the exact median of hours per direction between two hubs."""
    totals = moves.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("legs"), F.countDistinct("parcel_no").alias("parcels"))
    ranked = number_rows(moves.select(*PAIR, "micros"), PAIR, ["micros"], F.floor(F.col("micros") / MICROS_PER_HOUR))
    # the middle one, or the middle two
    middle = F.col(SEQ).between(F.floor((F.col("legs") + 1) / 2), F.floor(F.col("legs") / 2) + 1)
    return (
        ranked.join(totals, PAIR).where(middle)
        .groupBy(*PAIR, "legs", "parcels").agg((F.avg("micros") / MICROS_PER_HOUR).alias("median_hours"))
    )


HUB_TRANSIT_TIMES_SQL = """
WITH j AS (SELECT s.*, row_number() OVER (PARTITION BY scan_uid ORDER BY l.modified_at DESC, l.path DESC,
             scanned_at DESC, weight_kg DESC NULLS LAST, hub_code DESC NULLS LAST, parcel_no DESC NULLS LAST) AS r
           FROM hub_scans s JOIN landing_files l USING (file_id)),
p AS (SELECT hub_code AS to_hub, parcel_no, lag(hub_code) OVER w AS from_hub,
             epoch_us(scanned_at) - lag(epoch_us(scanned_at)) OVER w AS micros
      FROM j WHERE r = 1 AND hub_code IS NOT NULL
      WINDOW w AS (PARTITION BY parcel_no ORDER BY scanned_at, scan_uid))
SELECT from_hub, to_hub, count(*) AS legs, count(DISTINCT parcel_no) AS parcels,
       median(micros) / 3600000000 AS median_hours
FROM p WHERE from_hub <> to_hub GROUP BY 1, 2
"""


def hub_transit_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel times between hubs from the latest version of every scan."""
    latest = latest_per_uid(
        load(spark, tables_dir, "hub_scans"), load(spark, tables_dir, "landing_files"),
        last_ties=("hub_code", "parcel_no", "shipper_account", "scan_type"),
    )
    # the legs are read three times
    location = new_run_dir(spark, "hub-legs")
    legs(latest).write.parquet(location)
    return transit_times(spark.read.parquet(location))
