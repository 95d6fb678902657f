SELECT DISTINCT v[1] AS gender_code, v[2] AS marital_code, v[3] AS year_joined,
    v[4] AS year_resigned, donor_rank, donor_employee_no, donor_value AS donor_year_of_birth,
    distance
FROM donors JOIN encoded USING (row_id) WHERE target = 5
