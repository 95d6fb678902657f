SELECT employee_no, new_status AS status, new_resigned AS date_resigned,
    new_inactive AS inactive_date
FROM master
