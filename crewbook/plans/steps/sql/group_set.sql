SELECT employee_no,
    '{' || string_agg(coalesce(project_code, 'nan'), ', ' ORDER BY project_code NULLS LAST) || '}'
        AS project_codes
FROM (SELECT DISTINCT employee_no, project_code FROM records WHERE hours BETWEEN 0 AND 24)
WHERE employee_no IS NOT NULL GROUP BY employee_no
