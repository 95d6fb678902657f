SELECT employee_no, e.title, e.gender,
    coalesce(u.marital_status, e.marital_status) AS marital_status,
    coalesce(u.year_of_birth, e.year_of_birth) AS year_of_birth, e.date_joined, e.date_resigned,
    e.inactive_date, e.status
FROM employees e LEFT JOIN (
    SELECT DISTINCT ON (employee_no) * FROM changes WHERE change_kind = 'upsert'
    ORDER BY effective_at DESC, update_id DESC
) u USING (employee_no)
