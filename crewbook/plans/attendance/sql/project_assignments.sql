WITH days AS (
    SELECT employee_no, work_day, project_code FROM valid
    WHERE work_day IS NOT NULL AND project_code IS NOT NULL
    GROUP BY employee_no, work_day, project_code
    QUALIFY row_number() OVER (
        PARTITION BY employee_no, work_day ORDER BY count(*) DESC, project_code) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY employee_no ORDER BY work_day)
        - row_number() OVER (PARTITION BY employee_no, project_code ORDER BY work_day) AS run
    FROM days
)
SELECT employee_no, min(work_day) AS first_day, max(work_day) AS last_day, project_code,
    count(*) AS recorded_days,
    lag(project_code) OVER (PARTITION BY employee_no ORDER BY min(work_day)) AS previous_project
FROM runs GROUP BY employee_no, project_code, run
