SELECT attendance_id, late_minutes, round_even(late_minutes / 60 * 100, 0) / 100 + 0.0 AS late_hours
FROM records
