SELECT employee_no FROM attendance EXCEPT SELECT employee_no FROM employees
