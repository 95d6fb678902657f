SELECT attendance_id, employee_no, project_code, work_date, hours AS work_hours,
    CASE WHEN hours < lower_fence THEN 'low' ELSE 'high' END AS side,
    hours BETWEEN 0 AND 24 AS in_valid_range
FROM records, hours_fences
WHERE is_known AND (hours < lower_fence - 1e-9 OR hours > upper_fence + 1e-9)
