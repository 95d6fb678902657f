SELECT pay_id, employee_no, if(month_start IS NULL, 'unknown', pay_month) AS pay_month, pay,
    net = 0 AS repaired
FROM paid
