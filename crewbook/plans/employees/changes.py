"""Apply the change data capture (CDC) feed of upserts and deletes to the employee master."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewbook.functions.labels import first_match
from crewbook.operators.aggregates import latest_per_key
from crewbook.operators.columns import require_columns, select_columns, union_by_name
from crewbook.operators.filters import differs
from crewbook.operators.joins import exclude_flagged, flag_known_keys
from crewbook.operators.ordering import SortedBlocks
from crewbook.sources.schemas import EMPLOYEE_KEY, EMPLOYEE_UPDATES, EMPLOYEES
from crewbook.sources.store import Table

# The latest update by these columns takes precedence, regardless of arrival time.
UPDATE_ORDER = ("effective_at", "update_id")

HISTORY_FIELDS = ("designation_id", "reporting_emp_1", "marital_status", "status")


def _rejection_reason() -> Column:
    return first_match(
        {
            "no_employee_no": F.isnull(EMPLOYEE_KEY),
            "unknown_change_kind": F.expr(
                "(change_kind IN ('upsert', 'delete')) IS NOT TRUE"
            ),
        }
    )


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return upserts and deletes with a non-null employee key, adding an `is_delete` flag."""
    valid = updates.where(F.isnull(_rejection_reason()))
    return valid.withColumn("is_delete", F.col("change_kind") == "delete")


def filter_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return deduplicated invalid updates with their rejection `reason`."""
    return (
        updates.withColumn("reason", _rejection_reason())
        .where("reason IS NOT NULL")
        .distinct()
    )


def apply_updates(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each employee's latest valid update, replacing or deleting all their master rows.

    `origin` is `kept`, `updated` or `inserted`, and `update_id` identifies the applied update.
    If `employees` is the output of a previous run, inserted rows keep their `inserted` origin.
    """
    require_columns(updates, EMPLOYEE_UPDATES.names, "employee_updates")
    master = select_columns(employees, EMPLOYEES.names)
    latest_upserts = latest_per_key(
        filter_valid_updates(updates), EMPLOYEE_KEY, UPDATE_ORDER
    ).where("NOT is_delete")
    original = (
        employees.where("origin != 'inserted'")
        if "origin" in employees.columns
        else master
    )
    upserted = flag_known_keys(
        latest_upserts, original, EMPLOYEE_KEY, "existed"
    ).selectExpr(
        *EMPLOYEES.names, "if(existed, 'updated', 'inserted') AS origin", "update_id"
    )
    unchanged = exclude_flagged(master, filter_valid_updates(updates), EMPLOYEE_KEY)
    return union_by_name([unchanged.withColumn("origin", F.lit("kept")), upserted])


class EmployeeMasterStore:
    """The persisted employee master and a quarantine table for rejected updates."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.table = Table(spark, f"{out_dir}/employee_master")
        self.quarantine = Table(spark, f"{out_dir}/update_quarantine")

    def merge(self, employees: DataFrame, updates: DataFrame) -> None:
        """Merge the change feed into the stored master, or into `employees` on the first run.

        `updates` must be the full feed so that a backdated update cannot overwrite a later one.
        """
        current = self.table.read() if self.table.exists() else employees
        merged = apply_updates(current, updates)
        self.quarantine.replace(filter_invalid_updates(updates))
        self.table.replace(merged)


def employee_history(updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of `HISTORY_FIELDS`; `valid_to` is exclusive, null if current.

    The number of updates per employee is unbounded, so window functions run over sorted blocks.
    """
    # A delete has a null state, so it differs from any upsert but not from another delete.
    state = F.when(~F.col("is_delete"), F.struct(*HISTORY_FIELDS))
    deduplicated = latest_per_key(
        filter_valid_updates(updates), [EMPLOYEE_KEY, "effective_at"], ["update_id"]
    )
    states = deduplicated.select(
        EMPLOYEE_KEY, F.col("effective_at").alias("valid_from"), state.alias("state")
    )
    return (
        SortedBlocks.of(states, [EMPLOYEE_KEY], ["valid_from"])
        .lag("previous", F.col("state"))
        .where(differs(F.col("state"), F.col("previous")))
        .lead("valid_to", F.col("valid_from"))
        .running_sum("version_no", F.expr("int(state IS NOT NULL)"))
        .rows()
        .where("state IS NOT NULL")
        .selectExpr(
            EMPLOYEE_KEY,
            "int(version_no) AS version_no",
            "state.*",
            "valid_from",
            "valid_to",
        )
    )


def publish_history(updates: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the `employee_history` table and return its contents."""
    table = Table(updates.sparkSession, f"{out_dir}/employee_history")
    table.replace(employee_history(updates))
    return table.read()
