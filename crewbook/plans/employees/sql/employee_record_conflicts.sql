SELECT employee_no, column_name, count(*) AS record_count, count(DISTINCT [cell]) AS value_count,
    min(cell) AS smallest_value, max(cell) AS largest_value
FROM (SELECT employee_no, COLUMNS(* EXCLUDE (employee_no))::VARCHAR FROM employees)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (employee_no))))
GROUP BY ALL HAVING value_count > 1
