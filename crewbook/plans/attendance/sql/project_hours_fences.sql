SELECT project_code, count(*) AS value_count, q[1] AS q1, q[2] AS median_hours, q[3] AS q3,
    count(*) FILTER (hours < q[1] - 3 * (q[3] - q[1]) - 1e-9) AS low_count,
    count(*) FILTER (hours > q[3] + 3 * (q[3] - q[1]) + 1e-9) AS high_count
FROM (
    SELECT project_code, hours,
        quantile_cont(hours, [0.25, 0.5, 0.75]) OVER (PARTITION BY project_code) AS q
    FROM worked
)
GROUP BY project_code, q
