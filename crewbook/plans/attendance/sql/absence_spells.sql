WITH days AS (
    SELECT employee_no, work_day, max(hours) > 0 AS present
    FROM valid WHERE work_day IS NOT NULL GROUP BY ALL
)
SELECT a.employee_no, min(a.work_day) AS first_day, max(a.work_day) AS last_day,
    count(*) AS absent_days, w.work_day AS returned_on
FROM (FROM days WHERE NOT present) a ASOF LEFT JOIN (FROM days WHERE present) w
    ON a.employee_no = w.employee_no AND a.work_day < w.work_day
GROUP BY a.employee_no, w.work_day
