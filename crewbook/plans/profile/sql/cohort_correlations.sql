WITH ranked AS (
    SELECT *,
        if(x IS NULL, NULL, rank() OVER by_x + count(*) OVER by_x) AS x_rank,
        if(y IS NULL, NULL, rank() OVER by_y + count(*) OVER by_y) AS y_rank
    FROM cohort_pairs
    WINDOW by_x AS (PARTITION BY year_joined, measure_a, measure_b ORDER BY x NULLS LAST),
        by_y AS (PARTITION BY year_joined, measure_a, measure_b ORDER BY y NULLS LAST)
)
SELECT year_joined, measure_a, measure_b, count(x) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
FROM ranked GROUP BY ALL
