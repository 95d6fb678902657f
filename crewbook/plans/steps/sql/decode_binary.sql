SELECT employee_no, avg(v[2]) AS marital_code,
    CASE max(v[2]) WHEN 1 THEN 'Married' WHEN 0 THEN 'Single' END AS marital_status
FROM encoded GROUP BY employee_no
