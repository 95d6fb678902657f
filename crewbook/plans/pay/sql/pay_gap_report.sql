SELECT pay_id, employee_no, total_earnings_2, total_deduction, net_salary, difference,
    row_number() OVER (ORDER BY difference DESC NULLS FIRST, pay_id) AS gap_rank
FROM payslips WHERE flagged
