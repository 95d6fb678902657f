SELECT * FROM attendance_measures
