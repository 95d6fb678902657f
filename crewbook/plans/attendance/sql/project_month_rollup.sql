SELECT CASE grouping(project_code, work_month) WHEN 0 THEN 'month' WHEN 1 THEN 'project'
        ELSE 'total' END AS grain,
    project_code, work_month, count(DISTINCT employee_no) AS employee_count,
    count(*) FILTER (hours > 0) AS worked_rows, count(*) FILTER (hours = 0) AS absent_rows,
    sum(hours) AS total_hours, avg(hours) FILTER (hours > 0) AS average_hours
FROM (SELECT *, strftime(work_day, '%Y-%m') AS work_month FROM valid)
GROUP BY ROLLUP (project_code, work_month) HAVING count(*) > 0
