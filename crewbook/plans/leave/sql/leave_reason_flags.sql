SELECT employee_no, coalesce(leave_type, '0') AS leave_type,
    coalesce(apply_type, '0') AS apply_type,
    CASE WHEN is_listed THEN '1' WHEN is_blank THEN '0' ELSE remarks END AS reason_provided,
    days_between
FROM requests WHERE is_known
