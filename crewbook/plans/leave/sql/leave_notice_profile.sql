SELECT apply_type,
    CASE WHEN days_between < 0 THEN 'advance' WHEN days_between = 0 THEN 'same_day'
        WHEN days_between <= 600 THEN 'after' WHEN days_between > 600 THEN 'too_late'
        ELSE 'unreadable' END AS notice_band,
    count(*) AS request_count, count(DISTINCT employee_no) AS employee_count,
    avg(days_between) AS mean_lag, median(days_between) AS median_lag
FROM requests WHERE is_known GROUP BY ALL
