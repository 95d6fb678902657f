SELECT employee_no, v[3] AS year_joined,
    if(date_resigned = '\N', 0, try_cast(regexp_extract(date_resigned, '\d{4}$') AS INTEGER))
        AS year_resigned
FROM encoded
