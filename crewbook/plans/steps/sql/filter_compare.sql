SELECT pay_id, employee_no, total_earnings_2, total_deduction, net_salary
FROM payslips WHERE net IS DISTINCT FROM 0
