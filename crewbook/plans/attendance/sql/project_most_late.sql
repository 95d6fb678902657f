SELECT project_code,
    (row_number() OVER (PARTITION BY project_code ORDER BY late_seconds DESC, employee_no))::INTEGER
        AS late_rank,
    employee_no, late_count, late_seconds
FROM (
    SELECT project_code, employee_no, count(*) AS late_count,
        sum(in_time_s - shift_start_s)::BIGINT AS late_seconds
    FROM worked WHERE project_code IS NOT NULL AND in_time_s > shift_start_s GROUP BY ALL
)
QUALIFY late_rank <= 3
