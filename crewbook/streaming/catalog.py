"""Registry of streaming jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crewbook.sources.inputs import read_tables
from crewbook.streaming import attendance, clashes, employees, pay
from crewbook.streaming.feeds import FILES_PER_BATCH, read_feed


@dataclass(frozen=True)
class StreamJob:
    """A streaming job with its input feeds and static lookup tables."""

    function: Callable[..., DataFrame]
    feeds: tuple[str, ...]
    tables: tuple[str, ...] = ("employees",)

    def run(
        self,
        spark: SparkSession,
        feeds_dir: str,
        data_dir: str,
        out_dir: str,
        trigger_interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> DataFrame:
        """Run the job, reading each feed from the `feeds_dir` subfolder named after its table."""
        streams = [
            read_feed(spark, f"{feeds_dir}/{t}", t, files_per_batch) for t in self.feeds
        ]
        return self.function(
            *streams,
            *read_tables(spark, data_dir, *self.tables),
            out_dir,
            trigger_interval,
        )


STREAM_JOBS = {
    "attendance_summary": StreamJob(
        attendance.maintain_attendance_summary, ("attendance",)
    ),
    "attendance_landing": StreamJob(attendance.land_attendance, ("attendance",)),
    "project_daily_hours": StreamJob(
        attendance.maintain_project_daily_hours, ("attendance",)
    ),
    "work_runs": StreamJob(attendance.watch_work_runs, ("attendance",)),
    "leave_work_clashes": StreamJob(
        clashes.watch_leave_work_clashes, ("leaves", "attendance")
    ),
    "pay_gap_alerts": StreamJob(pay.raise_pay_alerts, ("salary",)),
    "employee_state": StreamJob(
        employees.maintain_employee_state, ("employee_updates",), ()
    ),
    "update_imputation": StreamJob(employees.complete_updates, ("employee_updates",)),
}
