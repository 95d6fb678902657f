WITH months AS (
    SELECT strftime(unnest(generate_series(date_trunc('month', min(joined_on)),
        max(greatest(joined_on, left_on)), INTERVAL 1 MONTH)), '%Y-%m') AS calendar_month
    FROM spans
),
moves AS (
    SELECT calendar_month,
        count(*) FILTER (strftime(joined_on, '%Y-%m') = calendar_month) AS joiners,
        count(*) FILTER (strftime(left_on, '%Y-%m') = calendar_month) AS leavers,
        count(*) FILTER (strftime(joined_on, '%Y-%m') <= calendar_month)
            - count(*) FILTER (strftime(left_on, '%Y-%m') <= calendar_month) AS headcount
    FROM months, spans GROUP BY calendar_month
)
SELECT *, leavers / nullif(lag(headcount) OVER (ORDER BY calendar_month), 0) AS turnover FROM moves
