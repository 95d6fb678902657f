SELECT pay_id, gap FROM payslips
