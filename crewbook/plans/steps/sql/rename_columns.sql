SELECT pay_id, employee_no, total_earnings_2 AS gross, total_deduction AS deductions,
    net_salary AS net
FROM salary
