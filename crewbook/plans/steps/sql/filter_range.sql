SELECT attendance_id, employee_no, hourly_time, hours FROM records WHERE hours BETWEEN 0 AND 24
