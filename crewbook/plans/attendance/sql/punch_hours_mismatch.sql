SELECT attendance_id, employee_no, round(hours * 3600)::BIGINT AS recorded_seconds,
    exited - entered AS punched_seconds,
    CASE WHEN abs(recorded_seconds + 86400 - punched_seconds) <= 60 THEN 'midnight' ELSE 'other' END
        AS cause
FROM records WHERE is_known AND hours <> 0 AND abs(recorded_seconds - punched_seconds) > 60
