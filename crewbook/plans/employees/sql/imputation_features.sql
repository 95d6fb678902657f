SELECT employee_no, v[1] AS gender_code, v[2] AS marital_code, v[3] AS year_joined,
    v[4] AS year_resigned, v[5] AS year_of_birth
FROM encoded
