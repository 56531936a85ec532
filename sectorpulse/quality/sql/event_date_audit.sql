WITH checked AS (
    SELECT globaleventid, sqldate, monthyear, year, dateadded,
        regexp_full_match(sqldate, '[0-9]{8}') AND try_strptime(sqldate, '%Y%m%d') IS NOT NULL AS day_ok,
        coalesce(regexp_full_match(monthyear, '[0-9]{4}(0[1-9]|1[0-2])'), false) AS month_ok,
        coalesce(regexp_full_match(year, '[0-9]{4}'), false) AS year_ok,
        regexp_full_match(dateadded, '[0-9]{8}([0-9]{6})?')
            AND try_strptime(rpad(dateadded, 14, '0'), '%Y%m%d%H%M%S') IS NOT NULL AS added_ok
    FROM news_events
)
SELECT * FROM (
    SELECT globaleventid, sqldate, monthyear, year, dateadded, unnest([
        CASE WHEN NOT day_ok THEN 'bad_sqldate' END,
        CASE WHEN NOT month_ok THEN 'bad_monthyear' END,
        CASE WHEN NOT year_ok THEN 'bad_year' END,
        CASE WHEN NOT added_ok THEN 'bad_dateadded' END,
        CASE WHEN day_ok AND month_ok AND monthyear <> left(sqldate, 6) THEN 'month_mismatch' END,
        CASE WHEN day_ok AND year_ok AND year <> left(sqldate, 4) THEN 'year_mismatch' END,
        CASE WHEN day_ok AND added_ok AND left(dateadded, 6) > left(sqldate, 6) THEN 'late_month' END
    ]) AS problem
    FROM checked
)
WHERE problem IS NOT NULL
