SELECT employee_no, count(*) AS valid_rows, count(*) FILTER (hours = 0) AS absent_count,
    absent_count / valid_rows AS absence_rate, count(DISTINCT [project_code]) AS project_count,
    absent_count = valid_rows AS always_absent
FROM valid GROUP BY employee_no
