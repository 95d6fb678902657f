"""Streaming jobs for the attendance feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewbook.functions.dates import days_between, utc_date
from crewbook.operators.aggregates import sums
from crewbook.operators.columns import union_by_name
from crewbook.operators.intervals import merge_date_ranges
from crewbook.operators.joins import (
    MAX_BROADCAST_KEYS,
    keep_known_keys,
    key_difference,
    flag_known_keys,
    filter_by_batch_keys,
)
from crewbook.plans.attendance.records import (
    PROJECT,
    filter_valid_dates,
    invalid_hours_reason,
    filter_valid_records,
    with_hours,
    worked_records,
)
from crewbook.plans.attendance.summary import (
    summarise_totals,
    compute_row_metrics,
    aggregate_metrics,
)
from crewbook.scratch import save_step, scratch_scope, staged
from crewbook.sources.schemas import ATTENDANCE, EMPLOYEE_KEY
from crewbook.sources.store import Table, date_range_partition, key_range_partition
from crewbook.streaming.feeds import (
    BATCH_COL,
    append_versions,
    maintain_table,
    get_latest_versions,
)

# A record is late if it arrives more than this many days after its work date.
LATE_AFTER_DAYS = 7
# Minimum number of consecutive worked days for a run to be reported.
LONG_RUN_DAYS = 7

# Rows that match on all of these columns are duplicates.
_RECORD_COLS = [name for name in ATTENDANCE.names if name != "received_at"]
_DATED_HOURS_COLS = [EMPLOYEE_KEY, "work_date", "hourly_time"]
_RUN_KEYS = [EMPLOYEE_KEY, "first_day", "last_day"]


def maintain_attendance_summary(
    attendance: DataFrame, employees: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain the attendance summary, upserting the employees changed by each batch."""
    path = f"{out_dir}/live_attendance_summary"
    table = Table(employees.sparkSession, path, key_range_partition(EMPLOYEE_KEY))
    totals = aggregate_metrics(
        compute_row_metrics(attendance.where(F.isnotnull(EMPLOYEE_KEY)))
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as updated_totals:
            summary = keep_known_keys(
                summarise_totals(updated_totals), employees, EMPLOYEE_KEY
            )
            append_versions(table, summary, batch_id)

    return maintain_table(
        table, totals, upsert_batch, every, "update", current_summaries
    ).drop(BATCH_COL)


def current_summaries(stored: DataFrame) -> DataFrame:
    """Return the latest row per employee from the `maintain_attendance_summary` table."""
    return get_latest_versions(stored, EMPLOYEE_KEY)


def maintain_project_daily_hours(
    attendance: DataFrame, employees: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain hours and absences per project and work date, updating totals as records arrive."""
    delay_days = days_between(utc_date(F.col("received_at")), F.col("day"))
    measures = {
        "worked_rows": F.expr("count_if(hours > 0)"),
        "absent_rows": F.expr("count_if(hours = 0)"),
        "total_hours": F.sum("hours"),
        "late_rows": F.count_if(delay_days > LATE_AFTER_DAYS),
    }
    path = f"{out_dir}/project_daily_hours"
    table = Table(employees.sparkSession, path, date_range_partition("work_date"))

    def append_totals(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = (
            keep_known_keys(
                filter_valid_dates(filter_valid_records(batch_df)),
                employees,
                EMPLOYEE_KEY,
            )
            .groupBy(PROJECT, F.col("day").alias("work_date"))
            .agg(*(measure.alias(name) for name, measure in measures.items()))
        )
        table.append(batch_totals, batch=batch_id)

    input_stream = attendance.select(*_DATED_HOURS_COLS, PROJECT, "received_at")
    return maintain_table(
        table, input_stream, append_totals, every, combine=daily_totals
    )


def daily_totals(stored: DataFrame) -> DataFrame:
    """Sum the partial aggregates stored by `maintain_project_daily_hours` per project and day."""
    keys = [PROJECT, "work_date"]
    return stored.groupBy(*keys).agg(*sums(*stored.drop(*keys).columns))


def landing_tables(spark: SparkSession, out_dir: str) -> tuple[Table, Table]:
    """Return the accepted and quarantine tables written by `land_attendance`."""
    partition_expr = key_range_partition("attendance_id")
    return (
        Table(spark, f"{out_dir}/landed_attendance", partition_expr),
        Table(spark, f"{out_dir}/attendance_quarantine", partition_expr),
    )


def land_attendance(
    attendance: DataFrame, employees: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Deduplicate records and append each to the accepted table, or to quarantine with a reason."""
    accepted, quarantine = landing_tables(employees.sparkSession, out_dir)
    is_unknown = F.col("is_stranger") | F.isnull(EMPLOYEE_KEY)
    reject_reason = F.when(is_unknown, "unknown_employee").otherwise(
        invalid_hours_reason()
    )

    def land_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            # The unmatched keys can often be broadcast even when the employee master is too large.
            unmatched = save_step(key_difference(batch_df, employees, EMPLOYEE_KEY))
            unmatched = (
                F.broadcast(unmatched)
                if unmatched.count() <= MAX_BROADCAST_KEYS
                else unmatched
            )
            records = flag_known_keys(
                with_hours(batch_df), unmatched, EMPLOYEE_KEY, "is_stranger"
            )
            validated = save_step(records.withColumn("reason", reject_reason))
            partitions = accepted.partitions_of(validated)
            # Idempotent on replay: rows that are already quarantined are not appended again.
            invalid_rows = validated.where("reason IS NOT NULL").select(
                *_RECORD_COLS, "reason"
            )
            quarantine.append_new(invalid_rows, "attendance_id", partitions)
            quarantine.compact()
            valid_rows = validated.where("reason IS NULL").select(
                *_RECORD_COLS, "hours"
            )
            accepted.append_new(valid_rows, "attendance_id", partitions, batch_id)

    landed = maintain_table(
        accepted, attendance.select(*_RECORD_COLS), land_batch, every
    )
    return landed.selectExpr(
        *("hours AS work_hours" if n == "hourly_time" else n for n in _RECORD_COLS)
    )


def watch_work_runs(
    attendance: DataFrame, employees: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Track runs of consecutive worked days and return those lasting at least `LONG_RUN_DAYS`.

    Short runs are stored too, since a late record can merge two of them. Runs are partitioned by
    end date, because a run that ended well before a batch's earliest date cannot change. Each batch
    reads only the runs of its own employees and writes only those that it changes.
    """
    table = Table(
        employees.sparkSession, f"{out_dir}/work_runs", date_range_partition("last_day")
    )

    def update_runs(batch_df: DataFrame, batch_id: int) -> None:
        worked_days = filter_valid_dates(worked_records(batch_df)).selectExpr(
            EMPLOYEE_KEY, "day AS first_day", "day AS last_day", "hours AS total_hours"
        )
        batch_runs = merge_date_ranges(worked_days, EMPLOYEE_KEY, ["total_hours"])
        with staged(keep_known_keys(batch_runs, employees, EMPLOYEE_KEY)) as new_runs:
            changes = new_runs
            if table.exists() and (batch_partitions := table.partitions_of(new_runs)):
                min_partition = min(map(int, batch_partitions))
                partitions = {
                    value
                    for value in table.partitions()
                    if int(value) >= min_partition - 1
                }
                stored = current_runs(
                    filter_by_batch_keys(table.read(partitions), new_runs, EMPLOYEE_KEY)
                )
                changes = _compute_run_changes(stored.drop(BATCH_COL), new_runs)
            append_versions(table, changes, batch_id)

    return (
        maintain_table(
            table,
            attendance.select(*_DATED_HOURS_COLS),
            update_runs,
            every,
            combine=current_runs,
        )
        .withColumn("run_days", F.expr("datediff(last_day, first_day) + 1L"))
        .where(f"run_days >= {LONG_RUN_DAYS}")
        .select(EMPLOYEE_KEY, "first_day", "last_day", "run_days", "total_hours")
    )


def current_runs(stored: DataFrame) -> DataFrame:
    """Return the latest runs stored by `watch_work_runs`, except those merged into longer runs."""
    return get_latest_versions(stored, *_RUN_KEYS).where("total_hours IS NOT NULL")


def _compute_run_changes(stored: DataFrame, new_runs: DataFrame) -> DataFrame:
    """Return merged runs containing `new_runs`, plus tombstones (null hours) for replaced runs."""
    all_runs = union_by_name([stored, new_runs.withColumn("arrivals", F.lit(1))])
    merged_runs = merge_date_ranges(all_runs, EMPLOYEE_KEY, ["total_hours", "arrivals"])
    return (
        union_by_name([merged_runs, stored.select(*_RUN_KEYS)])
        .groupBy(*_RUN_KEYS)
        .agg(
            F.max("total_hours").alias("total_hours"),
            F.max("arrivals").alias("arrivals"),
        )
        .where("total_hours IS NULL OR arrivals > 0")
        .drop("arrivals")
    )
