WITH dates AS (
    SELECT 'employees' AS source_table, column_name, cell
    FROM employees UNPIVOT (cell FOR column_name IN (date_joined, date_resigned, inactive_date))
    UNION ALL
    SELECT 'attendance', column_name, cell
    FROM attendance UNPIVOT (cell FOR column_name IN (work_date, out_date))
    UNION ALL
    SELECT 'leaves', column_name, cell
    FROM (SELECT leave_date, word AS applied_date FROM leave_words)
    UNPIVOT (cell FOR column_name IN (leave_date, applied_date))
),
attempts AS (
    SELECT *, unnest(range(5)) AS place,
        unnest(['yyyy-MM-dd', 'd-MMM-yyyy', 'yyyy/MM/dd', 'M/d/yyyy', 'd/M/yyyy']) AS source_form,
        unnest([
            if(cell SIMILAR TO '\d{4}-\d\d-\d\d', try_strptime(cell, '%Y-%m-%d'), NULL),
            if(cell SIMILAR TO '\d\d?-[A-Z][a-z]{2}-\d{4}', try_strptime(cell, '%d-%b-%Y'), NULL),
            if(cell SIMILAR TO '\d{4}/\d\d/\d\d', try_strptime(cell, '%Y/%m/%d'), NULL),
            if(cell SIMILAR TO '\d\d?/\d\d?/\d{4}', try_strptime(cell, '%m/%d/%Y'), NULL),
            if(cell SIMILAR TO '\d\d?/\d\d?/\d{4}', try_strptime(cell, '%d/%m/%Y'), NULL)
        ]) AS reading
    FROM (SELECT *, row_number() OVER () AS cell_no FROM dates)
),
fitting AS (
    SELECT *, count(*) OVER same_cell AS forms, count(DISTINCT reading) OVER same_cell AS meanings
    FROM attempts WHERE year(reading) > 0
    WINDOW same_cell AS (PARTITION BY cell_no)
)
SELECT source_table, column_name, source_form, count(*) AS fitting_cells,
    count(*) FILTER (forms = 1) AS sole_cells, count(*) FILTER (meanings > 1) AS contested_cells,
    (row_number() OVER (PARTITION BY column_name ORDER BY sole_cells DESC, place))::INT
        AS preference
FROM fitting GROUP BY source_table, column_name, source_form, place
