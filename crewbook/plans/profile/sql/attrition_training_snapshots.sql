WITH months AS (
    SELECT DISTINCT date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS first_day
    FROM attendance
    WHERE first_day BETWEEN (SELECT date_trunc('month', min(joined_on)) FROM spans)
        AND (SELECT max(greatest(joined_on, left_on)) FROM spans)
),
versions AS (
    SELECT * FROM months JOIN records ON epoch_us(received_at) < epoch_us(first_day)
    QUALIFY row_number() OVER (PARTITION BY first_day, attendance_id ORDER BY received_at DESC) = 1
),
attendance_then AS (
    SELECT first_day, employee_no,
        round_even(sum(round(hours * 1e6)) / (1e4 * count(*) FILTER (hours > 0)), 0) / 100
            AS average_work_time,
        round_even(avg(round_even(late_minutes / 60 * 100, 0)) FILTER (hours > 0), 0) / 100 + 0.0
            AS average_late_hours,
        round_even(avg(round_even(leave_early_minutes / 60 * 100, 0)) FILTER (hours > 0), 0) / 100
            + 0.0 AS average_leave_early_hours,
        count(*) FILTER (hours = 0) AS absent_count
    FROM versions WHERE hours BETWEEN 0 AND 24 GROUP BY ALL HAVING max(hours) > 0
),
pay_then AS (
    SELECT first_day, employee_no, (sum(cents) // (100 * count(*)))::BIGINT AS average_salary
    FROM months JOIN paid ON epoch_us(received_at) < epoch_us(first_day) GROUP BY ALL
),
leave_then AS (
    SELECT first_day, employee_no,
        count(*) FILTER (leave_type = 'Half Day') AS half_day_count,
        count(*) FILTER (leave_type = 'Full Day') AS full_day_count,
        count(*) FILTER (apply_type = 'Anual') AS anual_count,
        count(*) FILTER (apply_type = 'Casual') AS casual_count
    FROM months JOIN requests ON applied_day < first_day
    WHERE days_between BETWEEN 1 AND 600 GROUP BY ALL
)
SELECT strftime(first_day, '%Y-%m') AS snapshot_month, employee_no,
    (first_day - joined_on)::INTEGER AS tenure_days, COLUMNS('^average_|_count$'),
    coalesce(left_on <= last_day(first_day), false) AS left_in_month
FROM (
    FROM months
    JOIN spans ON joined_on < first_day AND coalesce(left_on, first_day) >= first_day
    LEFT JOIN attendance_then USING (first_day, employee_no)
    LEFT JOIN pay_then USING (first_day, employee_no)
    LEFT JOIN leave_then USING (first_day, employee_no)
)
