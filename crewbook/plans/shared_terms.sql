-- Parsed tables and summaries that several statements build on.
WITH known AS (SELECT DISTINCT employee_no FROM employees),
missing_tokens AS (
    SELECT unnest([
        '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
        'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ]) AS token
),
holiday_days AS (
    SELECT try_cast(holiday_date AS DATE) AS day, count(*) AS listed_times
    FROM holidays
    WHERE holiday_date SIMILAR TO '\d{4}-\d\d-\d\d' AND try_cast(holiday_date AS DATE) IS NOT NULL
    GROUP BY ALL
),
read_attendance AS (
    SELECT *,
        CASE WHEN trim(hourly_time, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
            AND isfinite(try_cast(hourly_time AS DOUBLE))
            THEN try_cast(hourly_time AS DOUBLE) END AS hours,
        CASE WHEN COLUMNS('^(work|out)_date$') SIMILAR TO '\d{4}-\d\d-\d\d'
            THEN try_cast(COLUMNS('^(work|out)_date$') AS DATE) END AS '\1_day',
        CASE WHEN COLUMNS('^(in_time|out_time|shift_.*)$')
            SIMILAR TO '([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?'
            THEN epoch(try_cast(COLUMNS('^(in_time|out_time|shift_.*)$') AS TIME))::INTEGER
            END AS '\1_s',
        coalesce(employee_no IN (FROM known), false) AS is_known
    FROM attendance
),
records AS (
    SELECT *,
        epoch(work_day)::BIGINT + in_time_s AS entered,
        epoch(out_day)::BIGINT + out_time_s AS exited,
        (in_time_s - shift_start_s) / 60 AS late_minutes,
        (shift_end_s - out_time_s) / 60 AS leave_early_minutes
    FROM read_attendance
),
valid AS (SELECT * FROM records WHERE is_known AND hours BETWEEN 0 AND 24),
worked AS (SELECT * FROM valid WHERE hours > 0),
current_records AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY attendance_id ORDER BY received_at DESC) = 1
),
hours_fences AS (
    SELECT count(hours) AS value_count,
        quantile_cont(hours, 0.25) AS q1, quantile_cont(hours, 0.75) AS q3,
        q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
    FROM records WHERE is_known
),
attendance_measures AS (
    SELECT employee_no,
        round_even(sum(round(hours * 1e6)) / (1e4 * count(*) FILTER (hours > 0)), 0) / 100
            AS average_work_time,
        round_even(avg(round_even(late_minutes / 60 * 100, 0)) FILTER (hours > 0), 0) / 100 + 0.0
            AS average_late_hours,
        round_even(avg(round_even(leave_early_minutes / 60 * 100, 0)) FILTER (hours > 0), 0) / 100
            + 0.0 AS average_leave_early_hours,
        '{' || concat_ws(', ', string_agg(DISTINCT project_code, ', ' ORDER BY project_code),
            CASE WHEN count(project_code) < count(*) THEN 'nan' END) || '}' AS project_codes,
        count(*) FILTER (hours = 0) AS absent_count
    FROM valid GROUP BY employee_no HAVING max(hours) > 0
),
pay_totals AS (
    SELECT pay_id, employee_no, pay_month, received_at,
        CASE WHEN isfinite(total_earnings_2) THEN total_earnings_2 END AS gross,
        CASE WHEN isfinite(total_deduction) THEN total_deduction END AS deductions,
        CASE WHEN isfinite(net_salary) THEN net_salary END AS net
    FROM salary
),
payslips AS (
    SELECT *, gross AS total_earnings_2, deductions AS total_deduction, net AS net_salary,
        abs(net - (gross - deductions)) AS gap,
        try_cast(trunc(gap) AS BIGINT) AS difference,
        coalesce(net <> 0 AND gross <> 0 AND gap >= 1000, false) AS flagged,
        CASE WHEN net = 0 THEN gross ELSE net END AS pay,
        try_cast(round(pay * 100) AS BIGINT) AS cents,
        CASE WHEN pay_month SIMILAR TO '\d{4}-\d\d' THEN try_cast(pay_month || '-01' AS DATE) END
            AS month_start,
        coalesce(employee_no IN (FROM known), false) AS is_known
    FROM pay_totals
),
paid AS (SELECT * FROM payslips WHERE is_known AND NOT flagged AND pay <> 0),
salary_measures AS (
    SELECT employee_no, (sum(cents) // (100 * count(*)))::BIGINT AS average_salary
    FROM paid GROUP BY employee_no
),
amounts AS (
    SELECT pay_id, employee_no, pay_month, component, amount
    FROM (SELECT * EXCLUDE (pay_grade, day_wage, pay_note, received_at) FROM salary)
    UNPIVOT (amount FOR component IN (COLUMNS(* EXCLUDE (pay_id, employee_no, pay_month))))
    WHERE isfinite(amount)
),
components AS (
    SELECT list_position(['earnings', 'deductions', 'display_totals', 'display_other'], list) - 1
            AS category,
        list, regexp_replace(lower(trim(cell, ' ')), '[^a-z0-9]+', '_', 'g') AS component,
        min(trim(cell, ' ')) AS label
    FROM salary_dictionary UNPIVOT (cell FOR list IN (COLUMNS(*)))
    WHERE trim(cell, ' ') <> '' GROUP BY ALL
),
leave_words AS (
    SELECT *, nullif(regexp_extract(applied_date, '[^ \t\r\n]+'), '') AS word FROM leaves
),
requests AS (
    SELECT *,
        CASE WHEN leave_date SIMILAR TO '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}'
            THEN try_strptime(leave_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS leave_day,
        CASE WHEN word SIMILAR TO '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}'
            THEN try_strptime(word, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS applied_day,
        (applied_day - leave_day)::INTEGER AS days_between,
        remarks IS NULL OR remarks = '\N' OR remarks IN (FROM missing_tokens) AS is_blank,
        coalesce(remarks IN (FROM reason_phrases), false) AS is_listed,
        coalesce(employee_no IN (FROM known), false) AS is_known
    FROM leave_words
),
leave_measures AS (
    SELECT employee_no,
        count(*) FILTER (leave_type = 'Half Day') AS half_day_count,
        count(*) FILTER (leave_type = 'Full Day') AS full_day_count,
        count(*) FILTER (apply_type = 'Anual') AS anual_count,
        count(*) FILTER (apply_type = 'Casual') AS casual_count
    FROM requests WHERE is_known AND days_between BETWEEN 1 AND 600 GROUP BY employee_no
),
master AS (
    SELECT *,
        CASE WHEN status = 'Active' THEN 'active'
            WHEN date_resigned = '0000-00-00' AND inactive_date = '0000-00-00' THEN 'reactivated'
            WHEN date_resigned = '0000-00-00' THEN 'resigned_filled'
            WHEN inactive_date = '0000-00-00' THEN 'inactive_filled'
            ELSE 'none' END AS status_rule,
        status_rule IN ('active', 'reactivated') AS is_open,
        CASE WHEN gender = 'Male' THEN 'Mr'
            WHEN gender = 'Female' AND title = 'Single' THEN 'Miss'
            WHEN gender = 'Female' AND title = 'Married' THEN 'Ms' ELSE title END AS new_title,
        CASE WHEN is_open THEN 'Active' ELSE status END AS new_status,
        CASE WHEN is_open THEN '\N' WHEN status_rule = 'resigned_filled' THEN inactive_date
            ELSE date_resigned END AS new_resigned,
        CASE WHEN is_open THEN '\N' WHEN status_rule = 'inactive_filled' THEN date_resigned
            ELSE inactive_date END AS new_inactive,
        CASE WHEN COLUMNS('^(.*date.*)$') SIMILAR TO '\d\d?/\d\d?/\d{4}'
            THEN try_strptime(COLUMNS('^(.*date.*)$'), '%m/%d/%Y')::DATE END AS 'read_\1'
    FROM employees
),
spans AS (
    SELECT employee_no, min(read_date_joined) AS joined_on,
        CASE WHEN NOT bool_or(is_open) THEN max(coalesce(read_date_resigned, read_inactive_date))
            END AS left_on
    FROM master
    WHERE read_date_joined IS NOT NULL
        AND (is_open OR coalesce(read_date_resigned, read_inactive_date) >= read_date_joined)
    GROUP BY employee_no
),
encoded AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id, [
        CASE gender WHEN 'Female' THEN 0 WHEN 'Male' THEN 1 END,
        CASE marital_status WHEN 'Single' THEN 0 WHEN 'Married' THEN 1 END,
        try_cast(regexp_extract(date_joined, '\d{4}$') AS INTEGER),
        CASE WHEN new_resigned = '\N' THEN 0
            ELSE try_cast(regexp_extract(new_resigned, '\d{4}$') AS INTEGER) END,
        try_cast(regexp_extract(year_of_birth, '^\d{4}$') AS INTEGER)
    ] AS v
    FROM master
),
donors AS (
    SELECT row_id, employee_no, target, donor_employee_no, donor_value,
        sqrt(5 * list_avg(squares)) AS distance,
        (row_number() OVER (
            PARTITION BY row_id, target
            ORDER BY list_sum(squares) * 12 // list_count(squares), donor_employee_no, donor_value
        ))::INTEGER AS donor_rank
    FROM (
        SELECT r.row_id, r.employee_no, target, d.employee_no AS donor_employee_no,
            d.v[target] AS donor_value,
            [(r.v[i] - d.v[i]) * (r.v[i] - d.v[i]) FOR i IN range(1, 6)] AS squares
        FROM encoded r, range(1, 6) t(target), encoded d
        WHERE r.v[target] IS NULL AND d.v[target] IS NOT NULL
    )
    WHERE list_count(squares) > 0 QUALIFY donor_rank <= 10
),
filled AS (
    SELECT row_id, list(coalesce(v[target], fill, overall) ORDER BY target) AS f
    FROM (
        SELECT row_id, v, target, avg(v[target]) OVER (PARTITION BY target) AS overall
        FROM encoded, range(1, 6) t(target)
    )
    LEFT JOIN (SELECT row_id, target, avg(donor_value) AS fill FROM donors GROUP BY ALL)
        USING (row_id, target)
    GROUP BY row_id
),
cleaned AS (
    SELECT employee_no, new_title AS title, gender,
        CASE WHEN f[2] > 0 THEN 'Married' WHEN f[2] = 0 THEN 'Single' END AS marital_status,
        round_even(f[5], 0)::BIGINT AS year_of_birth, date_joined, new_resigned AS date_resigned,
        new_inactive AS inactive_date, new_status AS status
    FROM encoded JOIN filled USING (row_id)
),
cohort_cells AS (
    FROM (
        SELECT row_number() OVER () AS row_no,
            CASE WHEN date_joined[-4:] SIMILAR TO '\d{4}' THEN date_joined[-4:]::INT END
                AS year_joined,
            COLUMNS('^year_of_birth$|^average_|_count$')::DOUBLE
        FROM (
            FROM cleaned
            LEFT JOIN attendance_measures USING (employee_no)
            LEFT JOIN salary_measures USING (employee_no)
            LEFT JOIN leave_measures USING (employee_no)
        )
    ) UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (row_no, year_joined))))
),
cohort_pairs AS (
    SELECT a.year_joined, a.measure AS measure_a, b.measure AS measure_b,
        if(b.amount IS NULL, NULL, a.amount) AS x, if(a.amount IS NULL, NULL, b.amount) AS y
    FROM cohort_cells a JOIN cohort_cells b ON a.row_no = b.row_no AND a.measure < b.measure
),
changes AS (
    SELECT DISTINCT * FROM employee_updates
    WHERE employee_no IS NOT NULL AND change_kind IN ('upsert', 'delete')
),
last_changes AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (
        PARTITION BY employee_no ORDER BY effective_at DESC, update_id DESC) = 1
),
managers AS (
    SELECT employee_no, min(reporting_emp_1)
        FILTER (reporting_emp_1 <> employee_no AND reporting_emp_1 IN (FROM known)) AS manager_no
    FROM employees GROUP BY employee_no
),
superiors AS (
    WITH RECURSIVE climb AS (
        SELECT employee_no, manager_no AS superior FROM managers WHERE manager_no IS NOT NULL
        UNION
        SELECT c.employee_no, m.manager_no
        FROM climb c JOIN managers m ON m.employee_no = c.superior
        WHERE m.manager_no IS NOT NULL
    )
    FROM climb
)
