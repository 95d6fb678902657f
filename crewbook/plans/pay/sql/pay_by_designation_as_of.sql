WITH held AS (
    SELECT p.employee_no, pay_month, pay,
        CASE change_kind WHEN 'upsert' THEN c.designation_id WHEN 'delete' THEN NULL
            ELSE (SELECT min(designation_id) FROM employees e WHERE e.employee_no = p.employee_no)
            END AS designation_id
    FROM paid p LEFT JOIN changes c ON c.employee_no = p.employee_no
        AND epoch(effective_at) < epoch(month_start + INTERVAL 1 MONTH)
    WHERE month_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pay_id ORDER BY effective_at DESC, update_id DESC) = 1
)
SELECT pay_month, designation_id, count(*) AS payslip_count,
    count(DISTINCT employee_no) AS employee_count, sum(pay) AS total_pay
FROM held GROUP BY ALL
