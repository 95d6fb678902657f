SELECT pay_id, net_salary, round_even(net * 10, 0) / 10 + 0.0 AS rounded_net FROM payslips
