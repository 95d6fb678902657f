WITH gone AS (
    SELECT employee_no, max(coalesce(read_date_resigned, read_inactive_date)) AS left_on
    FROM master GROUP BY employee_no HAVING NOT bool_or(is_open)
)
SELECT * FROM gone g,
    LATERAL (
        SELECT count(*) AS worked_rows_after FROM worked
        WHERE employee_no = g.employee_no AND work_day > left_on
    ),
    LATERAL (
        SELECT count(*) AS payslips_after, coalesce(sum(net), 0) AS net_paid_after FROM payslips
        WHERE employee_no = g.employee_no AND net > 0 AND month_start > date_trunc('month', left_on)
    )
WHERE worked_rows_after + payslips_after > 0
