SELECT attendance_id, employee_no, project_code, hours AS work_hours,
    late_minutes, leave_early_minutes,
    round_even(late_minutes / 60 * 100, 0) / 100 + 0.0 AS late_hours,
    round_even(leave_early_minutes / 60 * 100, 0) / 100 + 0.0 AS leave_early_hours
FROM worked
