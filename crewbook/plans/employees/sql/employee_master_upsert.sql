SELECT *, 'kept' AS origin, NULL::BIGINT AS update_id
FROM employees ANTI JOIN last_changes USING (employee_no)
UNION ALL BY NAME
SELECT * EXCLUDE (change_kind, effective_at, received_at),
    if(employee_no IN (FROM known), 'updated', 'inserted') AS origin
FROM last_changes WHERE change_kind = 'upsert'
