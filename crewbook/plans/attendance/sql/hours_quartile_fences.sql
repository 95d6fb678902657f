SELECT *, (
    SELECT count(*) FROM records
    WHERE is_known AND (hours < lower_fence - 1e-9 OR hours > upper_fence + 1e-9)
) AS outlier_count
FROM hours_fences
