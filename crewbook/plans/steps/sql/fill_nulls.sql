SELECT coalesce(COLUMNS(*)::VARCHAR, '0') FROM leaves
