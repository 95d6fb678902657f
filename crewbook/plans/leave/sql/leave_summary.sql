SELECT * FROM leave_measures
