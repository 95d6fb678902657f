SELECT count(net) AS value_count, avg(net) AS mean, quantile_cont(net, 0.25) AS q1,
    median(net) AS median, quantile_cont(net, 0.75) AS q3
FROM payslips
