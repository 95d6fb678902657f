SELECT pay_month, component, first_list AS category, count(*) AS payslip_count,
    sum(amount) AS total_amount
FROM amounts
JOIN (SELECT component, arg_min(list, category) AS first_list FROM components GROUP BY component)
    USING (component)
WHERE amount <> 0 GROUP BY ALL
