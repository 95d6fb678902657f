SELECT pay_id, gap FROM payslips ORDER BY gap DESC NULLS LAST
