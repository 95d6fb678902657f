SELECT employee_no, gender, v[1] AS gender_code, marital_status, v[2] AS marital_code FROM encoded
