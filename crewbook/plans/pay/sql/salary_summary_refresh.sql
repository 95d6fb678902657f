SELECT employee_no, count(*) AS pay_rows, sum(cents)::BIGINT AS total_cents,
    total_cents // (100 * pay_rows) AS average_salary, max(received_at) AS last_received_at
FROM paid GROUP BY employee_no
