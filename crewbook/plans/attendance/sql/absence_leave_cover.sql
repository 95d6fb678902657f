WITH absent AS (
    SELECT employee_no, work_day FROM valid WHERE work_day IS NOT NULL
    GROUP BY ALL HAVING max(hours) = 0
),
covered AS (
    SELECT a.employee_no, CASE WHEN work_day IN (SELECT day FROM holiday_days) THEN 'holiday'
        WHEN bool_or(leave_type = 'Full Day') THEN 'full'
        WHEN bool_or(leave_type = 'Half Day') THEN 'half' ELSE 'none' END AS cover
    FROM absent a LEFT JOIN requests r ON a.employee_no = r.employee_no AND work_day = leave_day
    GROUP BY a.employee_no, work_day
)
SELECT employee_no, count(*) AS absent_days, count(*) FILTER (cover = 'holiday') AS holiday_days,
    count(*) FILTER (cover = 'full') AS full_leave_days,
    count(*) FILTER (cover = 'half') AS half_leave_days,
    count(*) FILTER (cover = 'none') AS unexplained_days
FROM covered GROUP BY employee_no
