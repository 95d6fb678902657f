SELECT employee_no, pay_month, pay_cents, pay_cents - lag(pay_cents) OVER months AS change_cents,
    date_diff('month', lag(month_start) OVER months, month_start)::INTEGER AS months_since_previous,
    (sum(pay_cents) OVER (PARTITION BY employee_no, year(month_start) ORDER BY month_start))::BIGINT
        AS year_to_date_cents
FROM (
    SELECT employee_no, pay_month, month_start, sum(cents)::BIGINT AS pay_cents
    FROM paid WHERE month_start IS NOT NULL GROUP BY ALL
)
WINDOW months AS (PARTITION BY employee_no ORDER BY month_start)
