SELECT employee_no, nullif(year_of_birth, '''0000''') AS year_of_birth FROM employees
