SELECT employee_no, work_day AS work_date, sum(hours) AS day_hours,
    sum(sum(hours)) OVER week AS week_hours, (count(*) OVER week)::INTEGER AS week_days
FROM current_records WHERE is_known AND hours > 0 AND hours <= 24 AND work_day IS NOT NULL
GROUP BY employee_no, work_day
WINDOW week AS (PARTITION BY employee_no ORDER BY work_day RANGE INTERVAL 6 DAYS PRECEDING)
