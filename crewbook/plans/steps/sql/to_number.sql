SELECT attendance_id, employee_no, hourly_time, hours FROM records
