"""Reporting hierarchy and employee identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.functions.dates import parse_year
from crewbook.functions.text import fold_text, is_blank
from crewbook.operators.components import connected_components, edges_by_shared_value
from crewbook.operators.hierarchy import Hierarchy
from crewbook.operators.joins import distinct_keys, flag_known_keys
from crewbook.plans.attendance.records import filter_valid_records
from crewbook.sources.schemas import EMPLOYEE_KEY


def employee_groups(employees: DataFrame) -> DataFrame:
    """Return one designation and gender per employee number, resolving conflicting records."""
    is_male = "if(gender IN ('Female', 'Male'), gender = 'Male', NULL)"
    resolved_gender = f"if(min({is_male}) = max({is_male}), if(max({is_male}), 'Male', 'Female'), 'Unknown')"
    return employees.groupBy(EMPLOYEE_KEY).agg(
        F.min("designation_id").alias("designation_id"),
        F.expr(f"{resolved_gender} AS gender"),
    )


def _build_reporting_hierarchy(employees: DataFrame) -> Hierarchy:
    """Link each employee to their lowest `reporting_emp_1` that references another employee."""
    edges = employees.selectExpr(f"{EMPLOYEE_KEY} AS node", "reporting_emp_1 AS parent")
    employee_keys = employees.selectExpr(f"{EMPLOYEE_KEY} AS parent")
    manager = F.expr("min(if(is_known AND parent != node, parent, NULL)) AS parent")
    flagged_edges = flag_known_keys(edges, employee_keys, "parent", "is_known")
    return Hierarchy(flagged_edges.groupBy("node").agg(manager))


def reporting_chains(employees: DataFrame) -> DataFrame:
    """Return each employee's manager, root manager and depth, flagging chains with a cycle."""
    return (
        _build_reporting_hierarchy(employees)
        .chains()
        .selectExpr(
            f"node AS {EMPLOYEE_KEY}",
            "parent AS manager_no",
            "top AS top_no",
            "int(depth) AS chain_depth",
            "if(top IS NOT NULL, 'rooted', if(in_loop, 'in_loop', 'under_loop')) AS chain_state",
        )
    )


def manager_rollup(employees: DataFrame, attendance: DataFrame) -> DataFrame:
    """Roll up headcount, hours and absences over each manager's direct and indirect reports."""
    hierarchy = _build_reporting_hierarchy(employees)
    attendance_totals = (
        filter_valid_records(attendance)
        .groupBy(F.col(EMPLOYEE_KEY).alias("node"))
        .agg(
            F.expr("sum(hours) AS team_hours"),
            F.expr("count_if(hours = 0) AS team_absent_rows"),
        )
    )
    employee_metrics = hierarchy.links.join(
        attendance_totals, "node", "left"
    ).selectExpr(
        "node",
        "1L AS team_size",
        "zeroifnull(team_hours) AS team_hours",
        "zeroifnull(team_absent_rows) AS team_absent_rows",
    )
    team_totals = hierarchy.roll_up(employee_metrics).withColumnRenamed(
        "node", "manager_no"
    )
    by_manager = hierarchy.links.groupBy(F.col("parent").alias("manager_no"))
    return by_manager.agg(F.count("*").alias("direct_reports")).join(
        team_totals, "manager_no"
    )


def rehire_identity_groups(employees: DataFrame) -> DataFrame:
    """Group employee numbers linked transitively by employee code, or by name and birth year."""
    code = F.col("employee_code")
    name = fold_text(F.col("full_name"))
    year = parse_year(F.col("year_of_birth"))
    match_keys = F.array(
        F.when(~is_blank(code), F.concat(F.lit("card:"), code)),
        F.concat(year.cast("string"), F.lit(":"), F.nullif(name, F.lit(""))),
    )
    identities = employees.select(EMPLOYEE_KEY, F.explode(match_keys).alias("identity"))
    components = connected_components(
        edges_by_shared_value(identities, EMPLOYEE_KEY, "identity")
    )
    identity_groups = components.withColumnRenamed("node", EMPLOYEE_KEY)
    return (
        distinct_keys(employees, EMPLOYEE_KEY)
        .join(identity_groups, EMPLOYEE_KEY, "left")
        .selectExpr(
            EMPLOYEE_KEY,
            f"coalesce(component, {EMPLOYEE_KEY}) AS person_no",
            "coalesce(size, 1) AS group_size",
        )
    )
