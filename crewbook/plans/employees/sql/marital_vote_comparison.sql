SELECT employee_no, f[2] AS married_share,
    CASE WHEN f[2] > 0 THEN 'Married' WHEN f[2] <= 0 THEN 'Single' END AS any_vote_status,
    CASE WHEN f[2] > 0.5 THEN 'Married' WHEN f[2] <= 0.5 THEN 'Single' END AS majority_status
FROM encoded JOIN filled USING (row_id) WHERE v[2] IS NULL
