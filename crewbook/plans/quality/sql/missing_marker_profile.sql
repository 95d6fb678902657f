WITH text_columns AS (
    SELECT 'employees' AS source_table, * FROM (DESCRIBE employees)
    UNION ALL SELECT 'attendance', * FROM (DESCRIBE attendance)
    UNION ALL SELECT 'salary', * FROM (DESCRIBE salary)
    UNION ALL SELECT 'leaves', * FROM (DESCRIBE leaves)
),
cells AS (
    SELECT *, 1 AS present FROM (
        SELECT 'employees' AS source_table, COLUMNS(*)::VARCHAR FROM employees
        UNION ALL BY NAME SELECT 'attendance' AS source_table, COLUMNS(*)::VARCHAR FROM attendance
        UNION ALL BY NAME SELECT 'salary' AS source_table, COLUMNS(*)::VARCHAR FROM salary
        UNION ALL BY NAME SELECT 'leaves' AS source_table, COLUMNS(*)::VARCHAR FROM leaves
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_table))))
)
SELECT source_table, column_name, count(present) AS row_count,
    count(present) - count(cell) AS null_count,
    count(*) FILTER (cell IN (FROM missing_tokens)) AS token_count,
    count(*) FILTER (cell = '\N') AS backslash_n_count,
    count(*) FILTER (cell LIKE '0000-00-00%') AS zero_date_count,
    count(*) FILTER (cell = '''0000''') AS no_year_count, count(DISTINCT cell) AS distinct_count
FROM text_columns LEFT JOIN cells USING (source_table, column_name)
WHERE column_type = 'VARCHAR' GROUP BY source_table, column_name
