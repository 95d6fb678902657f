"""Detect days recorded as full-day leave in the leave feed but as worked in the attendance feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.operators.columns import union_by_name
from crewbook.operators.joins import join_lookup, keep_known_keys, filter_by_batch_keys
from crewbook.plans.attendance.records import filter_valid_dates, worked_records
from crewbook.plans.leave.records import leave_days
from crewbook.scratch import staged
from crewbook.sources.schemas import EMPLOYEE_KEY
from crewbook.sources.store import Table, date_range_partition
from crewbook.streaming.feeds import maintain_table

_EMPLOYEE_DAY_KEYS = [EMPLOYEE_KEY, "clash_date"]


def watch_leave_work_clashes(
    leaves: DataFrame,
    attendance: DataFrame,
    employees: DataFrame,
    out_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Append each worked record on a full leave day exactly once, regardless of arrival order.

    A matching record can arrive arbitrarily late, so a stream-stream join could never evict state.
    Both sides are stored in a bookings table instead, where a null attendance id indicates leave.
    Each batch reads only the bookings for its own employees and dates.
    """
    spark = employees.sparkSession
    bookings = Table(
        spark, f"{out_dir}/day_bookings", date_range_partition("clash_date")
    )
    clashes = Table(
        spark, f"{out_dir}/leave_work_clashes", date_range_partition("clash_date")
    )
    worked_days = filter_valid_dates(worked_records(attendance)).select(
        EMPLOYEE_KEY, "day", "attendance_id"
    )
    full_leave_days = leave_days(leaves).where("length = 1").select(EMPLOYEE_KEY, "day")
    input_stream = union_by_name([worked_days, full_leave_days]).withColumnRenamed(
        "day", "clash_date"
    )

    def append_clashes(batch_df: DataFrame, batch_id: int) -> None:
        with staged(
            batch_df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        ) as new_bookings:
            partitions = bookings.partitions_of(new_bookings)
            if not bookings.has_applied(batch_id):
                bookings.append(new_bookings, partitions, batch_id)
                bookings.compact()
            candidates = filter_by_batch_keys(
                bookings.read(partitions), new_bookings, _EMPLOYEE_DAY_KEYS
            )
            clashes.append(
                _find_new_clashes(batch_id, candidates, employees), partitions, batch_id
            )

    return maintain_table(clashes, input_stream, append_clashes, every)


def _find_new_clashes(
    batch_id: int, bookings: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return the clashes whose later-arriving side (work or leave) was first seen in this batch."""
    first_seen = bookings.groupBy(*_EMPLOYEE_DAY_KEYS, "attendance_id").agg(
        F.min("batch").alias("batch")
    )
    leave = first_seen.where("attendance_id IS NULL").selectExpr(
        *_EMPLOYEE_DAY_KEYS, "batch AS leave_batch"
    )
    clashes = join_lookup(
        first_seen.where("attendance_id IS NOT NULL"), leave, _EMPLOYEE_DAY_KEYS
    )
    new_clashes = clashes.where(F.greatest("batch", "leave_batch") == batch_id)
    return keep_known_keys(new_clashes, employees, EMPLOYEE_KEY).select(
        *_EMPLOYEE_DAY_KEYS, "attendance_id"
    )
