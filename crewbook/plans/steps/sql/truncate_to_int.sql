SELECT pay_id, net_salary, try_cast(trunc(net) AS BIGINT) AS whole_net FROM payslips
