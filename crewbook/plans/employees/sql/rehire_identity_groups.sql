WITH RECURSIVE marks AS (
    SELECT employee_no, [employee_code] AS mark FROM employees
    WHERE employee_code <> '\N' AND employee_code NOT IN (FROM missing_tokens)
    UNION
    SELECT employee_no,
        [trim(regexp_replace(lower(full_name), '[ \t\r\n]+', ' ', 'g'), ' '), year_of_birth] AS mark
    FROM employees WHERE year_of_birth SIMILAR TO '\d{4}' AND mark[1] <> ''
),
linked AS (
    SELECT employee_no, employee_no AS other FROM known
    UNION
    SELECT l.employee_no, b.employee_no
    FROM linked l JOIN marks a ON a.employee_no = l.other JOIN marks b ON a.mark = b.mark
)
SELECT employee_no, min(other) AS person_no, count(*) AS group_size FROM linked GROUP BY employee_no
