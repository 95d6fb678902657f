SELECT employee_no, title, gender, marital_status,
    nullif(year_of_birth, '''0000''') AS year_of_birth, date_joined, date_resigned, inactive_date,
    status, count(*) AS copies
FROM employees GROUP BY ALL
