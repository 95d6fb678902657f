SELECT * FROM salary_measures
