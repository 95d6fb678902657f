SELECT DISTINCT employee_no FROM attendance
