"""Schemas of the raw HR exports. Dates, times and hours arrive as strings and may be invalid."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

EMPLOYEE_KEY = "employee_no"

_TEXT = StringType()
_WHOLE = LongType()
_AMOUNT = DoubleType()
_MOMENT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


EMPLOYEES = _build_schema(
    employee_no=_WHOLE,
    employee_code=_TEXT,
    full_name=_TEXT,
    title=_TEXT,
    gender=_TEXT,
    marital_status=_TEXT,
    year_of_birth=_TEXT,
    date_joined=_TEXT,
    date_resigned=_TEXT,
    inactive_date=_TEXT,
    status=_TEXT,
    religion_id=_WHOLE,
    designation_id=_WHOLE,
    reporting_emp_1=_WHOLE,
    reporting_emp_2=_WHOLE,
)

# The employee master's attribute columns, excluding the key.
MASTER_FIELDS = EMPLOYEES.names[1:]

EMPLOYEE_UPDATES = _build_schema(
    update_id=_WHOLE,
    employee_no=_WHOLE,
    change_kind=_TEXT,
    effective_at=_MOMENT,
    received_at=_MOMENT,
    **{name: EMPLOYEES[name].dataType for name in MASTER_FIELDS},
)

ATTENDANCE = _build_schema(
    attendance_id=_WHOLE,
    employee_no=_WHOLE,
    project_code=_TEXT,
    work_date=_TEXT,
    out_date=_TEXT,
    in_time=_TEXT,
    out_time=_TEXT,
    hourly_time=_TEXT,
    shift_start=_TEXT,
    shift_end=_TEXT,
    received_at=_MOMENT,
)

ATTENDANCE_FILES = _build_schema(
    file_id=_WHOLE, file_name=_TEXT, received_at=_MOMENT, csv_text=_TEXT
)

SALARY = _build_schema(
    pay_id=_WHOLE,
    employee_no=_WHOLE,
    pay_month=_TEXT,
    total_earnings_2=_AMOUNT,
    total_deduction=_AMOUNT,
    net_salary=_AMOUNT,
    base_pay=_AMOUNT,
    overtime_pay=_AMOUNT,
    site_bonus=_AMOUNT,
    travel_refund=_AMOUNT,
    canteen_credit=_AMOUNT,
    back_pay=_AMOUNT,
    pension_share=_AMOUNT,
    loan_repayment=_AMOUNT,
    unpaid_time_cut=_AMOUNT,
    income_levy=_AMOUNT,
    employer_pension=_AMOUNT,
    days_paid=_AMOUNT,
    overtime_hours=_AMOUNT,
    pay_grade=_TEXT,
    day_wage=_TEXT,
    pay_note=_TEXT,
    received_at=_MOMENT,
)

LEAVES = _build_schema(
    employee_no=_WHOLE,
    leave_date=_TEXT,
    applied_date=_TEXT,
    leave_type=_TEXT,
    apply_type=_TEXT,
    remarks=_TEXT,
)

HOLIDAYS = _build_schema(holiday_date=_TEXT)

SALARY_DICTIONARY = _build_schema(
    earnings=_TEXT, deductions=_TEXT, display_totals=_TEXT, display_other=_TEXT
)

REASON_PHRASES = _build_schema(phrase=_TEXT)

REMARK_LABELS = _build_schema(label_id=_WHOLE, remarks=_TEXT, topic=_TEXT)

SCHEMAS = {
    "employees": EMPLOYEES,
    "employee_updates": EMPLOYEE_UPDATES,
    "attendance": ATTENDANCE,
    "attendance_files": ATTENDANCE_FILES,
    "salary": SALARY,
    "leaves": LEAVES,
    "holidays": HOLIDAYS,
    "salary_dictionary": SALARY_DICTIONARY,
    "reason_phrases": REASON_PHRASES,
    "remark_labels": REMARK_LABELS,
}

# Maps each required column to its header in the HR system's CSV exports.
EXPORT_HEADERS = {
    "employees": {
        "employee_no": "Employee_No",
        "employee_code": "Employee_Code",
        "full_name": "Name",
        "title": "Title",
        "gender": "Gender",
        "marital_status": "Marital_Status",
        "year_of_birth": "Year_of_Birth",
        "date_joined": "Date_Joined",
        "date_resigned": "Date_Resigned",
        "inactive_date": "Inactive_Date",
        "status": "Status",
        "religion_id": "Religion_ID",
        "designation_id": "Designation_ID",
        "reporting_emp_1": "Reporting_emp_1",
        "reporting_emp_2": "Reporting_emp_2",
    },
    "attendance": {
        "attendance_id": "id",
        "employee_no": "Employee_No",
        "project_code": "project_code",
        "work_date": "date",
        "out_date": "out_date",
        "in_time": "in_time",
        "out_time": "out_time",
        "hourly_time": "Hourly_Time",
        "shift_start": "Shift_Start",
        "shift_end": "Shift_End",
    },
    "salary": {
        "employee_no": "Employee_No",
        "total_earnings_2": "Total Earnings_2",
        "total_deduction": "Total Deduction",
        "net_salary": "Net Salary",
    },
    "leaves": {
        "employee_no": "Employee_No",
        "leave_date": "leave_date",
        "applied_date": "Applied Date",
        "leave_type": "Type",
        "apply_type": "apply_type",
        "remarks": "Remarks",
    },
}

# Profile headers in the same style as the exports, for tools that expect it.
PROFILE_HEADERS = {
    **EXPORT_HEADERS["employees"],
    "average_work_time": "Average_work_Time",
    "average_late_hours": "Average_late_hours",
    "average_leave_early_hours": "Average_leave_early_hours",
    "project_codes": "Project_Codes",
    "absent_count": "absent count",
    "average_salary": "Average Salary",
    "half_day_count": "Half_Day_Count",
    "full_day_count": "Full_Day_Count",
    "anual_count": "Anual_Count",
    "casual_count": "Casual_Count",
}
