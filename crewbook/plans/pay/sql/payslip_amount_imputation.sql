WITH slips AS MATERIALIZED (
    SELECT pay_id, [
        CASE WHEN isfinite(x) THEN x END
        FOR x IN [total_earnings_2, total_deduction, net_salary, days_paid, overtime_hours]
    ] AS v
    FROM salary
),
nearest AS (
    SELECT r.pay_id, target, d.v[target] AS given, d.pay_id AS giver,
        [(r.v[i] - d.v[i]) * (r.v[i] - d.v[i]) FOR i IN range(1, 6)] AS squares
    FROM slips r, range(1, 6) t(target), slips d
    WHERE r.v[target] IS NULL AND d.v[target] IS NOT NULL
),
fills AS (
    SELECT pay_id, target, avg(given) AS fill
    FROM (
        FROM nearest WHERE list_count(squares) > 0
        QUALIFY row_number() OVER (
            PARTITION BY pay_id, target ORDER BY list_sum(squares) * 5 / list_count(squares), giver
        ) <= 10
    )
    GROUP BY ALL
),
completed AS (
    SELECT pay_id, list(coalesce(v[target], fill, overall) ORDER BY target) AS f,
        (5 - count(v[target]))::INTEGER AS missing_count
    FROM (
        SELECT pay_id, v, target, avg(v[target]) OVER (PARTITION BY target) AS overall
        FROM slips, range(1, 6) t(target)
    )
    LEFT JOIN fills USING (pay_id, target)
    GROUP BY pay_id
)
SELECT pay_id, f[1] AS total_earnings_2, f[2] AS total_deduction, f[3] AS net_salary,
    f[4] AS days_paid, f[5] AS overtime_hours, missing_count
FROM completed
