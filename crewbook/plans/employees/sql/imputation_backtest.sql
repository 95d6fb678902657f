WITH pairs AS (
    SELECT r.row_id, r.v[5] AS truth, d.v[5] AS donor_year, d.employee_no,
        [(r.v[i] - d.v[i]) * (r.v[i] - d.v[i]) FOR i IN range(1, 5)] AS squares,
        list_sum(squares) * 12 // nullif(list_count(squares), 0) AS distance
    FROM encoded r JOIN encoded d ON (r.employee_no::HUGEINT - d.employee_no) % 5 <> 0
    WHERE r.v[5] IS NOT NULL AND d.v[5] IS NOT NULL
),
guesses AS (
    SELECT any_value(truth) AS truth, avg(donor_year) AS baseline,
        list(donor_year ORDER BY distance, employee_no, donor_year) FILTER (distance IS NOT NULL)
            AS nearest
    FROM pairs GROUP BY row_id
)
SELECT k, count(truth) AS tested_rows,
    avg(abs(coalesce(list_avg(nearest[1:k]), baseline) - truth)) AS mean_abs_error,
    avg(abs(baseline - truth)) AS baseline_error
FROM (VALUES (1), (5), (10), (20)) ks(k) LEFT JOIN guesses ON true GROUP BY k
