WITH a AS (
    SELECT employee_no, strftime(work_day, '%Y-%m') AS panel_month, sum(hours) AS hours,
        count(*) FILTER (hours > 0) AS present, count(*) FILTER (hours = 0) AS absent
    FROM valid WHERE work_day IS NOT NULL GROUP BY 1, 2
),
l AS (
    SELECT employee_no, strftime(leave_day, '%Y-%m') AS panel_month, count(*) AS away
    FROM requests WHERE is_known AND leave_day IS NOT NULL GROUP BY ALL
),
p AS (
    SELECT employee_no, pay_month AS panel_month, sum(pay) AS total_pay
    FROM paid WHERE month_start IS NOT NULL GROUP BY ALL
)
SELECT employee_no, panel_month, coalesce(present, 0) AS worked_rows,
    coalesce(absent, 0) AS absent_rows, coalesce(hours, 0) AS total_hours,
    coalesce(away, 0) AS leave_rows, total_pay
FROM a FULL JOIN l USING (employee_no, panel_month) FULL JOIN p USING (employee_no, panel_month)
