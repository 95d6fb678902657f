WITH fates AS (
    SELECT 'attendance' AS source_table, is_known, CASE WHEN hours IS NULL THEN 'unreadable'
        WHEN hours < 0 OR hours > 24 THEN 'out_of_range' WHEN hours = 0 THEN 'absent'
        ELSE 'kept' END AS fate
    FROM records
    UNION ALL
    SELECT 'salary', is_known, CASE WHEN flagged THEN 'gap' WHEN coalesce(pay, 0) = 0 THEN 'no_pay'
        WHEN net = 0 THEN 'repaired' ELSE 'kept' END
    FROM payslips
    UNION ALL
    SELECT 'leaves', is_known, CASE WHEN days_between IS NULL THEN 'unreadable'
        WHEN days_between <= 0 THEN 'not_late' WHEN days_between > 600 THEN 'out_of_range'
        ELSE 'kept' END
    FROM requests
)
SELECT source_table, if(is_known, fate, 'unknown_employee') AS outcome, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source_table) AS row_share
FROM fates GROUP BY 1, 2
