SELECT coalesce(COLUMNS(*)::VARCHAR, 'NA') FROM leaves
