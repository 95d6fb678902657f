WITH RECURSIVE trimmed AS (
    SELECT project_code, 0 AS passes, count(*) AS n, list(hours) AS kept
    FROM records WHERE is_known AND hours <> 0 GROUP BY project_code
    UNION ALL
    SELECT project_code, passes + 1, n,
        [x FOR x IN kept IF x BETWEEN q1 - 3 * (q3 - q1) - 1e-9 AND q3 + 3 * (q3 - q1) + 1e-9]
            AS inside
    FROM (
        SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS q1,
            list_aggregate(kept, 'quantile_cont', 0.75) AS q3
        FROM trimmed
    )
    WHERE len(inside) < len(kept)
)
SELECT project_code, passes AS rounds, len(kept) AS kept_count, n - len(kept) AS removed_count,
    list_min(kept) AS min_hours, list_max(kept) AS max_hours, list_avg(kept) AS mean_hours
FROM trimmed QUALIFY passes = max(passes) OVER (PARTITION BY project_code)
