SELECT source_table, employee_no, count(*) AS row_count
FROM (
    SELECT 'attendance' AS source_table, employee_no FROM attendance
    UNION ALL SELECT 'salary', employee_no FROM salary
    UNION ALL SELECT 'leaves', employee_no FROM leaves
)
ANTI JOIN known USING (employee_no) GROUP BY ALL
