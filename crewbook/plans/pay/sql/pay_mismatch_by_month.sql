SELECT pay_month, count(*) AS pay_rows, count(*) FILTER (gap IS NULL) AS incomplete_rows,
    count(*) FILTER (gap = 0) AS exact_rows,
    count(*) FILTER (gap > 0 AND has_zero) AS zero_amount_rows,
    count(*) FILTER (gap > 0 AND gap < 1 AND NOT has_zero) AS under_one_rows,
    count(*) FILTER (gap >= 1 AND gap < 1000 AND NOT has_zero) AS tolerated_rows,
    count(*) FILTER (flagged) AS flagged_rows,
    coalesce(sum(difference) FILTER (flagged), 0)::BIGINT AS flagged_gap_total
FROM (SELECT *, net = 0 OR gross = 0 AS has_zero FROM payslips) GROUP BY pay_month
