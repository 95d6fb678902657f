SELECT employee_no, donor_rank, donor_employee_no, donor_value AS donor_year_of_birth, distance
FROM donors WHERE target = 5
