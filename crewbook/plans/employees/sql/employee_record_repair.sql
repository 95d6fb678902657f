SELECT employee_no, gender, new_title AS title, new_status AS status, new_resigned AS date_resigned,
    new_inactive AS inactive_date, master.title IS DISTINCT FROM new_title AS title_changed,
    status_rule
FROM master
