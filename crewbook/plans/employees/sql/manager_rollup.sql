WITH booked AS (
    SELECT employee_no, sum(hours) AS hours, count(*) FILTER (hours = 0) AS absent
    FROM valid GROUP BY employee_no
)
SELECT superior AS manager_no, count(*) FILTER (managers.manager_no = superior) AS direct_reports,
    count(*) AS team_size, coalesce(sum(hours), 0) AS team_hours,
    coalesce(sum(absent), 0)::BIGINT AS team_absent_rows
FROM superiors JOIN managers USING (employee_no) LEFT JOIN booked USING (employee_no)
WHERE employee_no <> superior GROUP BY superior
