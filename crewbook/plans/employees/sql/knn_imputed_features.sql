SELECT employee_no, f[1] AS gender_code, f[2] AS marital_code, f[3] AS year_joined,
    f[4] AS year_resigned, f[5] AS year_of_birth, (5 - list_count(v))::INTEGER AS missing_count
FROM encoded JOIN filled USING (row_id)
