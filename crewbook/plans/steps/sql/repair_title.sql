SELECT employee_no, gender, marital_status,
    CASE WHEN gender = 'Male' THEN 'Mr'
        WHEN gender = 'Female' AND marital_status = 'Single' THEN 'Miss'
        WHEN gender = 'Female' AND marital_status = 'Married' THEN 'Ms' ELSE title END AS title
FROM employees
