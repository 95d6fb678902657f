WITH staff AS (
    SELECT project_code, employee_no, count(*) OVER (PARTITION BY project_code) AS size
    FROM (SELECT DISTINCT project_code, employee_no FROM valid)
)
SELECT a.project_code AS project_a, b.project_code AS project_b, a.size AS staff_a,
    b.size AS staff_b, count(*) AS shared_staff, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM staff a JOIN staff b ON a.employee_no = b.employee_no AND a.project_code < b.project_code
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
