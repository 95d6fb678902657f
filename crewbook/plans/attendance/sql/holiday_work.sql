SELECT day AS holiday_date, count(DISTINCT employee_no) FILTER (hours > 0) AS employees_worked,
    count(DISTINCT project_code) FILTER (hours > 0) AS projects_worked,
    coalesce(sum(hours), 0) AS total_hours, count(*) FILTER (hours = 0) AS absent_rows
FROM holiday_days LEFT JOIN valid ON work_day = day GROUP BY day
