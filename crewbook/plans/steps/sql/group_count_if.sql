SELECT employee_no, count(*) FILTER (leave_type = 'Half Day') AS half_day_count,
    count(*) FILTER (leave_type = 'Full Day') AS full_day_count
FROM leaves WHERE employee_no IS NOT NULL GROUP BY employee_no
