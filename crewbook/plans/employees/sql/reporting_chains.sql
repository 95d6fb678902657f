WITH lines AS (
    SELECT s.employee_no, min(superior) FILTER (m.manager_no IS NULL) AS top, count(*) AS depth,
        bool_or(superior = s.employee_no) AS returns
    FROM superiors s JOIN managers m ON m.employee_no = s.superior GROUP BY s.employee_no
)
SELECT employee_no, manager_no, if(manager_no IS NULL, employee_no, top) AS top_no,
    if(top_no IS NULL, NULL, coalesce(depth, 0))::INTEGER AS chain_depth,
    CASE WHEN top_no IS NOT NULL THEN 'rooted' WHEN returns THEN 'in_loop' ELSE 'under_loop' END
        AS chain_state
FROM managers LEFT JOIN lines USING (employee_no)
