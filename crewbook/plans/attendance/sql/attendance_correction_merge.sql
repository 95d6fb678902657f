SELECT *, min(received_at) OVER (PARTITION BY attendance_id) AS first_received_at
FROM attendance
QUALIFY row_number() OVER (PARTITION BY attendance_id ORDER BY received_at DESC) = 1
