WITH parts AS (
    SELECT pay_id, list AS side, sum(round(amount * 100))::BIGINT AS cents
    FROM amounts JOIN components USING (component) GROUP BY ALL
)
SELECT pay_id, side, employee_no, round(amount * 100)::BIGINT AS stated_cents,
    coalesce(cents, 0) AS component_cents, stated_cents - component_cents AS difference_cents
FROM amounts
JOIN (VALUES ('total_earnings_2', 'earnings'), ('total_deduction', 'deductions')) s(component, side)
    USING (component)
LEFT JOIN parts USING (pay_id, side)
WHERE difference_cents <> 0
