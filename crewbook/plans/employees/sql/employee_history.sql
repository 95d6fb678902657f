WITH states AS (
    SELECT *, if(change_kind = 'upsert', (designation_id, reporting_emp_1, marital_status, status),
        NULL) AS state
    FROM changes QUALIFY update_id = max(update_id) OVER (PARTITION BY employee_no, effective_at)
),
turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY employee_no ORDER BY effective_at)
)
SELECT employee_no, (count(state) OVER timeline)::INTEGER AS version_no, designation_id,
    reporting_emp_1, marital_status, status, effective_at AS valid_from,
    lead(effective_at) OVER timeline AS valid_to
FROM turns WINDOW timeline AS (PARTITION BY employee_no ORDER BY effective_at)
QUALIFY change_kind = 'upsert'
