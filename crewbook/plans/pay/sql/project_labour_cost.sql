WITH monthly AS (
    SELECT employee_no, pay_month, sum(pay) AS pay FROM paid WHERE month_start IS NOT NULL
    GROUP BY ALL
),
shares AS (
    SELECT employee_no, strftime(work_day, '%Y-%m') AS pay_month, project_code,
        hours / sum(hours) OVER (PARTITION BY employee_no, pay_month) AS share
    FROM worked
)
SELECT pay_month, project_code, sum(pay * coalesce(share, 1)) AS labour_cost,
    count(DISTINCT employee_no) AS employee_count
FROM monthly LEFT JOIN shares USING (employee_no, pay_month) GROUP BY ALL
