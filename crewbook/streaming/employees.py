"""Streaming jobs that consume the employee change feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.operators.imputation import KnnImputer
from crewbook.operators.joins import exclude_flagged, filter_by_batch_keys
from crewbook.plans.employees.changes import UPDATE_ORDER, filter_valid_updates
from crewbook.plans.employees.demographics import (
    BIRTH_YEAR,
    FEATURES,
    MARITAL,
    DEFAULT_NEIGHBOURS,
    IMPUTED_COLUMNS,
    decode_imputed_features,
    imputation_features,
    with_features,
)
from crewbook.sources.schemas import EMPLOYEE_KEY
from crewbook.sources.store import Table, key_range_partition
from crewbook.streaming.feeds import (
    BATCH_COL,
    append_versions,
    maintain_table,
    get_latest_versions,
)

STATE_FIELDS = ("designation_id", "reporting_emp_1", "status")


def maintain_employee_state(
    updates: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain each updated employee's latest state by effective time, regardless of arrival order.

    Deletes are kept as tombstones so that a late-arriving older upsert cannot restore the employee.
    """
    path = f"{out_dir}/employee_state"
    table = Table(updates.sparkSession, path, key_range_partition(EMPLOYEE_KEY))
    fields = (F.expr(f"if(is_delete, NULL, {name}) AS {name}") for name in STATE_FIELDS)
    state = F.struct(
        "update_id", "effective_at", F.col("is_delete").alias("is_deleted"), *fields
    )
    latest_df = (
        filter_valid_updates(updates)
        .groupBy(EMPLOYEE_KEY)
        .agg(F.max_by(state, F.struct(*UPDATE_ORDER)).alias("state"))
        .select(EMPLOYEE_KEY, "state.*")
    )
    upsert = partial(append_versions, table)
    return maintain_table(
        table, latest_df, upsert, every, "update", current_states
    ).drop(BATCH_COL)


def current_states(stored: DataFrame) -> DataFrame:
    """Return the latest row per employee from the table written by `maintain_employee_state`."""
    return get_latest_versions(stored, EMPLOYEE_KEY)


def complete_updates(
    updates: DataFrame, employees: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Append deduplicated upserts, imputing birth year and marital status from `employees`."""
    table = Table(
        employees.sparkSession,
        f"{out_dir}/completed_updates",
        key_range_partition("update_id"),
    )
    donors_df = imputation_features(employees)
    imputer = KnnImputer(
        donors_df, FEATURES, IMPUTED_COLUMNS, EMPLOYEE_KEY, DEFAULT_NEIGHBOURS
    )
    was_incomplete = F.isnull(BIRTH_YEAR) | F.isnull(MARITAL)
    upserts_df = with_features(
        filter_valid_updates(updates).where("NOT is_delete")
    ).select(
        "update_id", EMPLOYEE_KEY, *FEATURES, was_incomplete.alias("was_incomplete")
    )

    def impute_and_append(batch_df: DataFrame, batch_id: int) -> None:
        partitions = table.partitions_of(batch_df)
        new_df = batch_df.distinct()
        if table.exists():
            existing_df = filter_by_batch_keys(
                table.read(partitions), batch_df, "update_id"
            )
            new_df = exclude_flagged(new_df, existing_df, "update_id")
        imputed_df = decode_imputed_features(imputer.fill(new_df)).select(
            "update_id", EMPLOYEE_KEY, BIRTH_YEAR, "marital_status", "was_incomplete"
        )
        table.append(imputed_df, partitions, batch_id)

    return maintain_table(table, upserts_df, impute_and_append, every)
