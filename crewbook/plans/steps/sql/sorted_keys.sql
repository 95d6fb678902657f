SELECT DISTINCT employee_no FROM salary ORDER BY employee_no NULLS LAST
