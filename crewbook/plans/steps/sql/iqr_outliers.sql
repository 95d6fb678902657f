SELECT pay_id, employee_no, total_earnings_2, total_deduction, net_salary,
    if(net < q1, 'low', 'high') AS side
FROM payslips, (SELECT quantile_cont(net, 0.25) AS q1, quantile_cont(net, 0.75) AS q3 FROM payslips)
WHERE net NOT BETWEEN q1 - 3 * (q3 - q1) - 1e-9 AND q3 + 3 * (q3 - q1) + 1e-9
