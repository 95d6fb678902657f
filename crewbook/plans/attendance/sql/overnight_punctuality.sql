SELECT employee_no, count(*) AS shift_count,
    count(*) FILTER (entered > opens) AS late_count,
    sum(greatest(entered - opens, 0))::BIGINT AS late_seconds,
    count(*) FILTER (exited < closes) AS early_count,
    sum(greatest(closes - exited, 0))::BIGINT AS early_seconds,
    sum(greatest(exited - closes, 0))::BIGINT AS overtime_seconds
FROM (
    SELECT *, epoch(work_day) + shift_start_s AS opens,
        epoch(work_day + (shift_end_s <= shift_start_s)::INTEGER) + shift_end_s AS closes
    FROM worked
)
WHERE entered + exited + opens + closes IS NOT NULL GROUP BY employee_no
