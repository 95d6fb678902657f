SELECT employee_no, title, gender, marital_status, year_of_birth, date_joined, date_resigned,
    inactive_date, status
FROM employees
