SELECT employee_no, row_number() OVER (ORDER BY employee_no) AS roster_position,
    count(*) AS pay_rows
FROM payslips WHERE is_known GROUP BY employee_no
