SELECT attendance_id, late_minutes, leave_early_minutes FROM records
