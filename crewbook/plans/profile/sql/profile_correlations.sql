WITH profile AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, COLUMNS('^year_of_birth$|^average_|_count$')::DOUBLE
    FROM (
        FROM cleaned
        LEFT JOIN attendance_measures USING (employee_no)
        LEFT JOIN salary_measures USING (employee_no)
        LEFT JOIN leave_measures USING (employee_no)
    )
),
cells AS (FROM profile UNPIVOT (amount FOR measure IN (COLUMNS(* EXCLUDE (row_no))))),
measures AS (
    SELECT unnest([
        'year_of_birth', 'average_work_time', 'average_late_hours', 'average_leave_early_hours',
        'absent_count', 'average_salary', 'half_day_count', 'full_day_count', 'anual_count',
        'casual_count'
    ]) AS measure
),
ranked AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, a.amount AS x, b.amount AS y,
        rank() OVER by_x + count(*) OVER by_x AS x_rank,
        rank() OVER by_y + count(*) OVER by_y AS y_rank
    FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.measure < b.measure
    WINDOW by_x AS (PARTITION BY a.measure, b.measure ORDER BY a.amount),
        by_y AS (PARTITION BY a.measure, b.measure ORDER BY b.amount)
)
SELECT a.measure AS measure_a, b.measure AS measure_b, count(x) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
FROM measures a JOIN measures b ON a.measure < b.measure
LEFT JOIN ranked r ON r.measure_a = a.measure AND r.measure_b = b.measure
GROUP BY ALL
