SELECT employee_no, avg(hours) AS hours
FROM records WHERE hours > 0 AND hours <= 24 AND employee_no IS NOT NULL GROUP BY employee_no
