SELECT count(*) AS row_count FROM records WHERE hours BETWEEN 0 AND 24
