SELECT category, component, label, (count(*) OVER (PARTITION BY component))::INTEGER AS list_count,
    component IN (SELECT column_name FROM (DESCRIBE salary) WHERE column_type = 'DOUBLE')
        AS has_column
FROM components
