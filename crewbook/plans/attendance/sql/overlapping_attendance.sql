WITH intervals AS (
    SELECT attendance_id, employee_no, entered, exited,
        max(exited) OVER (
            PARTITION BY employee_no ORDER BY entered, attendance_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM current_records WHERE is_known AND exited - entered BETWEEN 1 AND 86400
),
compared AS (
    SELECT a.*, count(*) AS touching, count(*) FILTER (b.entered <= a.entered) AS open_at_entry
    FROM intervals a JOIN intervals b
        ON a.employee_no = b.employee_no AND a.entered < b.exited AND b.entered < a.exited
    GROUP BY ALL
)
SELECT employee_no, count(*) AS interval_count, count(*) FILTER (touching > 1) AS overlapping_count,
    sum(exited - entered)::BIGINT AS booked_seconds,
    sum(greatest(exited - greatest(entered, reached), 0))::BIGINT AS covered_seconds,
    max(open_at_entry) AS peak_open
FROM compared GROUP BY employee_no HAVING overlapping_count > 0
