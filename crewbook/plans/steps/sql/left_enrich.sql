SELECT employee_no, status, absent_count
FROM employees
LEFT JOIN (SELECT employee_no, count(*) AS absent_count FROM records WHERE hours = 0 GROUP BY ALL)
    USING (employee_no)
