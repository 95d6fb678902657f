WITH profile AS MATERIALIZED (
    SELECT status IS DISTINCT FROM 'Active' AS has_left, gender, marital_status,
        COLUMNS('^year_of_birth$|^average_|_count$')::DOUBLE
    FROM (
        FROM cleaned
        LEFT JOIN attendance_measures USING (employee_no)
        LEFT JOIN salary_measures USING (employee_no)
        LEFT JOIN leave_measures USING (employee_no)
    )
),
banded AS (
    SELECT factor, band, has_left
    FROM profile UNPIVOT INCLUDE NULLS (band FOR factor IN (gender, marital_status))
    UNION ALL
    SELECT factor, CASE WHEN amount IS NOT NULL THEN 'Q' || (
        1 + 4 * (rank() OVER (PARTITION BY factor ORDER BY amount NULLS LAST) - 1)
            // count(amount) OVER (PARTITION BY factor)) END, has_left
    FROM profile UNPIVOT INCLUDE NULLS (
        amount FOR factor IN (COLUMNS(* EXCLUDE (has_left, gender, marital_status))))
),
counted AS (
    SELECT factor, band, count(*) AS row_count, count(*) FILTER (has_left) AS left_count
    FROM banded GROUP BY ALL
),
expected AS (
    SELECT *, row_count * sum(left_count) OVER whole / sum(row_count) OVER whole AS leavers
    FROM counted WHERE band IS NOT NULL WINDOW whole AS (PARTITION BY factor)
),
strengths AS (
    SELECT factor, sqrt(
        sum((left_count - leavers) ** 2 * (1 / leavers + 1 / (row_count - leavers))) / sum(row_count)
    ) AS cramers_v
    FROM expected WHERE leavers > 0 AND leavers < row_count GROUP BY factor HAVING count(*) > 1
)
SELECT factor, band, row_count, left_count, left_count / row_count AS left_share, cramers_v
FROM counted LEFT JOIN strengths USING (factor)
