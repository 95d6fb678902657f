"""Tests for averages that are sensitive to floating-point error."""

from crewbook.plans.attendance.summary import attendance_summary
from crewbook.plans.pay.summary import salary_summary
from tests.compare import assert_rows_equal
from tests.rows import make_table_df


def make_employee_rows(column, values_by_employee):
    return [
        {"employee_no": employee_no, column: value}
        for employee_no, values in values_by_employee.items()
        for value in values
    ]


def master(spark):
    return make_table_df(spark, "employees", [{"employee_no": n} for n in range(9)])


def test_mean_hours_round_half_to_even_on_exact_decimal(spark):
    hours = {
        1: ["1.01", "1.02"],
        2: ["8.04", "8.05"],
        3: ["8.045000000001"],
        4: ["2.675"] * 7,
    }
    attendance = make_table_df(
        spark, "attendance", make_employee_rows("hourly_time", hours)
    )
    means = attendance_summary(attendance, master(spark)).select(
        "employee_no", "average_work_time"
    )
    assert_rows_equal(means, [(1, 1.02), (2, 8.04), (3, 8.05), (4, 2.68)])


def test_mean_hours_use_full_input_precision(spark):
    hours = {
        1: ["8.045000000000002"],
        2: ["7.374999999999999"],
        3: ["8.0450000000000004", " 8.0449999999999996 "],
        4: ["16.09", "1e-20"],
        5: ["8.04500000000000000000000000000001"],
    }
    attendance = make_table_df(
        spark, "attendance", make_employee_rows("hourly_time", hours)
    )
    means = attendance_summary(attendance, master(spark)).select(
        "employee_no", "average_work_time"
    )
    assert_rows_equal(means, [(1, 8.05), (2, 7.37), (3, 8.04), (4, 8.05), (5, 8.05)])


def test_average_pay_is_exact_or_null_on_overflow(spark):
    pay = {
        1: [0.1] * 10 + [10.0],
        2: [-7.5, -8.0],
        3: [1e18, 2.0],
        4: [9e16] * 3,
        5: [1e300, 5.0],
    }
    averages = salary_summary(
        make_table_df(spark, "salary", make_employee_rows("net_salary", pay)),
        master(spark),
    )
    assert_rows_equal(
        averages, [(1, 1), (2, -7), (3, 5 * 10**17 + 1), (4, 9 * 10**16), (5, None)]
    )
