SELECT employee_no, count(*) AS absent_count
FROM records WHERE hours = 0 AND employee_no IS NOT NULL GROUP BY employee_no
