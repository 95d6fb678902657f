WITH cells AS (
    SELECT column_name, CASE
        WHEN cell IS NULL OR cell IN (FROM missing_tokens) THEN 'missing'
        WHEN trim(cell, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
            AND isfinite(try_cast(cell AS DOUBLE)) THEN 'number'
        WHEN column_name IN ('pay_month', 'pay_grade', 'day_wage', 'pay_note') THEN 'text'
        ELSE 'missing' END AS kind
    FROM (SELECT COLUMNS(* EXCLUDE (received_at))::VARCHAR FROM salary)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) FILTER (kind = 'missing') AS missing_cells,
    count(*) FILTER (kind = 'number') AS number_cells,
    count(*) FILTER (kind = 'text') AS text_cells, text_cells = 0 AS is_numeric
FROM (DESCRIBE salary) LEFT JOIN cells USING (column_name)
WHERE column_name <> 'received_at' GROUP BY column_name
