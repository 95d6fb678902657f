SELECT employee_no, apply_type,
    CASE coalesce(apply_type, '\N') WHEN 'Annual' THEN 'Anual' WHEN 'casual' THEN 'Casual'
        WHEN '\N' THEN '0' ELSE apply_type END AS category
FROM leaves
