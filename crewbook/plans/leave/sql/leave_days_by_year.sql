SELECT employee_no, year(leave_day)::INTEGER AS leave_year,
    coalesce(sum(taken) FILTER (apply_type = 'Anual'), 0) AS anual_days,
    coalesce(sum(taken) FILTER (apply_type = 'Casual'), 0) AS casual_days,
    coalesce(sum(taken) FILTER (coalesce(apply_type, '') NOT IN ('Anual', 'Casual')), 0)
        AS other_days,
    sum(taken) AS total_days
FROM (
    SELECT DISTINCT employee_no, leave_day, apply_type,
        if(leave_type = 'Full Day', 1, 0.5)::DOUBLE AS taken
    FROM requests
    WHERE is_known AND leave_day IS NOT NULL AND leave_type IN ('Full Day', 'Half Day')
)
GROUP BY 1, 2
