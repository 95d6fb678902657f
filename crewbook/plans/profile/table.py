"""Build, publish and refresh the analysis-ready employee profile."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewbook.operators.columns import require_columns
from crewbook.operators.joins import (
    distinct_keys,
    exclude_flagged,
    keep_known_keys,
    key_difference,
    left_enrich,
)
from crewbook.plans.attendance.summary import attendance_summary
from crewbook.plans.employees.demographics import clean_employees
from crewbook.plans.leave.summary import leave_summary
from crewbook.plans.pay.summary import salary_summary
from crewbook.scratch import save_step
from crewbook.sources.schemas import EMPLOYEE_KEY, EMPLOYEES
from crewbook.sources.store import Table, key_range_partition


def join_summaries(employees: DataFrame, summaries: Iterable[DataFrame]) -> DataFrame:
    """Left join summaries that have one row per employee; unmatched employees get nulls."""
    return reduce(
        lambda acc, summary: left_enrich(acc, summary, EMPLOYEE_KEY),
        summaries,
        employees,
    )


def _build_summaries(
    attendance: DataFrame, salary: DataFrame, leaves: DataFrame | None
) -> list[DataFrame]:
    """Build summaries for all employee keys; the later join to the master drops unknown keys."""
    summaries = [attendance_summary(attendance, None), salary_summary(salary, None)]
    return summaries if leaves is None else [*summaries, leave_summary(leaves, None)]


def _assemble_profile(
    employees: DataFrame, summaries: Iterable[DataFrame]
) -> DataFrame:
    require_columns(employees, EMPLOYEES.names, "employees")
    return join_summaries(clean_employees(employees), summaries)


def employee_profile(
    employees: DataFrame,
    attendance: DataFrame,
    salary: DataFrame,
    leaves: DataFrame | None = None,
) -> DataFrame:
    """Return every cleaned master record with its attendance, pay and optional leave summaries.

    Only the imputation donor index is built eagerly; the rest is a single lazy query plan.
    """
    return _assemble_profile(employees, _build_summaries(attendance, salary, leaves))


class ProfileStore:
    """The published profile table. An interrupted write leaves the previous version readable."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.table = Table(
            spark,
            f"{out_dir}/employee_profile",
            partition_by=key_range_partition(EMPLOYEE_KEY),
        )

    def publish(
        self,
        employees: DataFrame,
        attendance: DataFrame,
        salary: DataFrame,
        leaves: DataFrame,
    ) -> None:
        """Build the full profile, and publish it if its row count matches the employee master."""
        profile = employee_profile(employees, attendance, salary, leaves)
        self.table.replace(profile, expect_rows=employees.count())

    def refresh(
        self,
        master: DataFrame,
        attendance: DataFrame,
        salary: DataFrame,
        leaves: DataFrame,
    ) -> None:
        """Sync the profile with an updated `master`, overwriting only the affected partitions.

        The attendance, salary and leave records must be those the profile was built from. Stored
        summaries then remain valid, so only new employee keys are aggregated. Imputation is rerun
        in full, because a change to one record can alter the donors of any other.
        """
        current = self.table.read()
        new_keys = save_step(key_difference(master, current, EMPLOYEE_KEY))
        fact_tables = (
            keep_known_keys(df, new_keys, EMPLOYEE_KEY)
            for df in (attendance, salary, leaves)
        )
        new_measures = join_summaries(new_keys, _build_summaries(*fact_tables))
        measures = (
            current.select(*new_measures.columns).distinct().unionByName(new_measures)
        )
        updated = save_step(_assemble_profile(master, [measures]))

        changed_keys = save_step(_changed_employees(current, updated))
        partitions = self.table.partitions_of(changed_keys)
        if partitions:
            unchanged = exclude_flagged(
                self.table.read(partitions), changed_keys, EMPLOYEE_KEY
            )
            merged = unchanged.unionByName(
                keep_known_keys(updated, changed_keys, EMPLOYEE_KEY)
            )
            self.table.replace(merged, partitions)


def _changed_employees(current: DataFrame, updated: DataFrame) -> DataFrame:
    """Return employee keys whose rows differ between the two profiles, compared as multisets."""
    signed = current.withColumn("sign", F.lit(-1)).unionByName(
        updated.withColumn("sign", F.lit(1))
    )
    count_diffs = signed.groupBy(*current.columns).agg(F.sum("sign").alias("balance"))
    return distinct_keys(count_diffs.where("balance != 0"), EMPLOYEE_KEY)
