"""Upsert attendance records into a stored table so that corrections replace earlier versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewbook.operators.columns import select_columns
from crewbook.operators.sieve import build_duplicate_key_bitmap, split_by_bitmap
from crewbook.sources.arrivals import iter_pending_loads
from crewbook.sources.schemas import ATTENDANCE
from crewbook.sources.store import Table, key_range_partition

_ID = "attendance_id"


def get_deliveries_table(spark: SparkSession, out_dir: str) -> Table:
    """Return the deliveries table. IDs increase over time, so only recent partitions need compaction."""
    return Table(spark, f"{out_dir}/current_attendance", key_range_partition(_ID))


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest version of each record, with its `first_received_at`.

    Records that the bitmap identifies as unique skip the shuffle.
    """
    fields = [name for name in ATTENDANCE.names if name != _ID]
    unique, possible_duplicates = split_by_bitmap(
        deliveries, build_duplicate_key_bitmap(deliveries, _ID), _ID
    )
    latest = F.max_by(F.struct(*fields), "received_at").alias("latest")
    first_received = F.min("first_received_at").alias("first_received_at")
    deduplicated = (
        possible_duplicates.groupBy(_ID)
        .agg(latest, first_received)
        .select(_ID, "latest.*", "first_received_at")
    )
    return unique.select(deduplicated.columns).union(deduplicated)


def upsert_batch(
    table: Table, batch_df: DataFrame, batch_id: int | None = None
) -> None:
    """Upsert a batch, keeping each ID's latest version. Batches may be replayed or out of order."""
    records = select_columns(batch_df, ATTENDANCE.names)
    records = records.withColumn("first_received_at", F.col("received_at"))
    table.append(table.arranged(records), batch=batch_id, is_arranged=True)
    table.compact(latest_deliveries)


def merge_deliveries(attendance: DataFrame, out_dir: str, loads: int = 3) -> DataFrame:
    """Upsert the deliveries not yet committed, in `loads` batches, and return the latest records."""
    table = get_deliveries_table(attendance.sparkSession, out_dir)
    for batch_id, batch_df in iter_pending_loads(
        attendance, [_ID, "received_at"], table, loads
    ):
        upsert_batch(table, batch_df, batch_id)
    return latest_deliveries(table.read())
