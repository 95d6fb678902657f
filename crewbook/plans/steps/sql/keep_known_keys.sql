SELECT * FROM leaves SEMI JOIN employees USING (employee_no)
