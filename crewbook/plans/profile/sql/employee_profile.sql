SELECT * FROM cleaned
LEFT JOIN attendance_measures USING (employee_no)
LEFT JOIN salary_measures USING (employee_no)
