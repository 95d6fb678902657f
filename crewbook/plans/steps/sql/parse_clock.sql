SELECT attendance_id, in_time_s AS in_seconds, out_time_s AS out_seconds FROM records
