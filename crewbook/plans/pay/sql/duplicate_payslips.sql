SELECT min(pay_id) AS first_pay_id, max(pay_id) AS last_pay_id, employee_no, pay_month,
    count(*) AS postings, (count(*) - 1) * net AS excess_net
FROM payslips WHERE employee_no IS NOT NULL
GROUP BY employee_no, pay_month, gross, deductions, net HAVING count(*) > 1
