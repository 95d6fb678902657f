SELECT employee_no, gender, marital_status, title, new_title AS standard_title,
    CASE WHEN gender = 'Male' THEN 'Mr'
        WHEN gender = 'Female' AND marital_status = 'Single' THEN 'Miss'
        WHEN gender = 'Female' AND marital_status = 'Married' THEN 'Ms' END AS expected_title
FROM master WHERE expected_title <> coalesce(title, '')
