WITH measures AS (
    SELECT unnest([
        'year_of_birth', 'average_work_time', 'average_late_hours', 'average_leave_early_hours',
        'absent_count', 'average_salary', 'half_day_count', 'full_day_count', 'anual_count',
        'casual_count'
    ]) AS measure
),
centred AS (
    SELECT *, row_number() OVER cohort = 1 AS is_first,
        if(min(x) OVER cohort < max(x) OVER cohort, x - avg(x) OVER cohort, 0) AS dx,
        if(min(y) OVER cohort < max(y) OVER cohort, y - avg(y) OVER cohort, 0) AS dy
    FROM cohort_pairs WHERE x IS NOT NULL
    WINDOW cohort AS (PARTITION BY year_joined, measure_a, measure_b)
)
SELECT a.measure AS measure_a, b.measure AS measure_b, count(x) AS pair_count,
    count(*) FILTER (is_first) AS group_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN min(dx) < max(dx) AND min(dy) < max(dy) THEN corr(dx, dy) END AS within_groups
FROM measures a JOIN measures b ON a.measure < b.measure
LEFT JOIN centred c ON c.measure_a = a.measure AND c.measure_b = b.measure
GROUP BY ALL
