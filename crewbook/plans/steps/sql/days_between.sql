SELECT employee_no, leave_day AS leave_date, applied_day AS applied_date, days_between FROM requests
