WITH people AS (
    SELECT employee_no, min(designation_id) AS designation_id,
        CASE string_agg(DISTINCT gender) FILTER (gender IN ('Female', 'Male'))
            WHEN 'Female' THEN 'Female' WHEN 'Male' THEN 'Male' ELSE 'Unknown' END AS gender
    FROM employees GROUP BY employee_no
)
SELECT ['both', 'designation', 'gender', 'total'][grouping(designation_id, gender) + 1] AS grain,
    designation_id, gender, count(*) AS employee_count, avg(average_salary) AS mean_salary,
    median(average_salary) AS median_salary
FROM salary_measures JOIN people USING (employee_no)
GROUP BY CUBE (designation_id, gender) HAVING count(*) > 0
