"""Report tests using small synthetic datasets and hand-calculated expected results."""

from datetime import date

from crewbook.plans.attendance.days import absence_spells
from crewbook.plans.employees.tenure import cohort_retention, monthly_headcount
from crewbook.plans.pay.reports import pay_by_designation_as_of, project_labour_cost
from tests.compare import assert_rows_equal
from tests.rows import make_table_df, make_timestamp


def table(spark, name, columns, *rows):
    return make_table_df(
        spark, name, [dict(zip(columns.split(), row, strict=True)) for row in rows]
    )


def staff(spark):
    return table(
        spark,
        "employees",
        "employee_no designation_id status date_joined date_resigned",
        (1, 10, "Active", "11/1/2021", None),
        (2, 10, "Inactive", "11/20/2021", "12/10/2021"),
        (3, 20, "Inactive", "12/1/2021", "12/31/2021"),
        (4, 20, "Active", "2/15/2022", None),
    )


def payslips(spark):
    return table(
        spark,
        "salary",
        "employee_no pay_month net_salary",
        (1, "2022-01", 900.0),
        (1, "2022-02", 600.0),
        (1, "2022-02", 100.0),
        (2, "2022-01", 400.0),
        (99, "2022-01", 5000.0),
    )


def test_retention_counts_only_milestones_within_observation_window(spark):
    # The data ends on 15 February. Employee 2 left after 20 days, and employee 3 after exactly 30.
    result_df = cohort_retention(staff(spark), after_days=(30, 80))
    assert_rows_equal(result_df, [(2021, 30, 3, 2, 2 / 3), (2021, 80, 2, 1, 0.5)])


def test_headcount_includes_month_without_joiners_or_leavers(spark):
    assert_rows_equal(
        monthly_headcount(staff(spark)),
        [
            ("2021-11", 2, 0, 2, None),
            ("2021-12", 1, 2, 1, 1.0),
            ("2022-01", 0, 0, 1, 0.0),
            ("2022-02", 1, 0, 2, 0.0),
        ],
    )


def test_pay_uses_new_designation_from_promotion_effective_month(spark):
    promotion = table(
        spark,
        "employee_updates",
        "update_id employee_no change_kind effective_at designation_id",
        (1, 1, "upsert", make_timestamp(50), 20),
    )
    result_df = pay_by_designation_as_of(payslips(spark), staff(spark), promotion)
    assert_rows_equal(
        result_df, [("2022-01", 10, 2, 2, 1300.0), ("2022-02", 20, 2, 1, 700.0)]
    )


def test_pay_is_allocated_to_projects_by_hours(spark):
    attendance = table(
        spark,
        "attendance",
        "employee_no project_code work_date hourly_time",
        (1, "A", "2022-01-03", "8"),
        (1, "B", "2022-01-04", "4"),
        (2, "B", "2022-01-04", "1"),
    )
    assert_rows_equal(
        project_labour_cost(payslips(spark), attendance, staff(spark)),
        [
            ("2022-01", "A", 600.0, 1),
            ("2022-01", "B", 700.0, 2),
            ("2022-02", None, 700.0, 1),
        ],
    )


def test_absence_spell_ends_only_on_worked_day(spark):
    daily_hours = [(3, "0"), (6, "0"), (7, "0"), (7, "8"), (10, "0"), (11, "junk")]
    attendance = table(
        spark,
        "attendance",
        "employee_no work_date hourly_time",
        *((1, f"2022-01-{day:02}", hours) for day, hours in daily_hours),
    )
    assert_rows_equal(
        absence_spells(attendance, staff(spark)),
        [
            (1, date(2022, 1, 3), date(2022, 1, 6), 2, date(2022, 1, 7)),
            (1, date(2022, 1, 10), date(2022, 1, 10), 1, None),
        ],
    )
