SELECT employee_no, coalesce(bool_or(status = 'Active'), false) AS any_active,
    (SELECT count(*) FROM attendance a WHERE a.employee_no = e.employee_no) AS attendance_rows,
    (SELECT count(*) FROM leaves l WHERE l.employee_no = e.employee_no) AS leave_rows
FROM employees e ANTI JOIN salary USING (employee_no) GROUP BY employee_no
