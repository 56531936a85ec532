SELECT published::DATE AS day, count(*) AS archives,
    count(*) FILTER (fetched::DATE > published::DATE) AS overdue,
    avg(date_diff('second', published, fetched)) / 60 AS mean_delay_minutes,
    max(date_diff('second', published, fetched)) / 60 AS max_delay_minutes
FROM (
    SELECT make_timestamp(epoch_us(fetched_at)) AS fetched,
        try_strptime(regexp_extract(file_name, '^([0-9]{14})(\.|$)', 1), '%Y%m%d%H%M%S') AS published
    FROM feed_archives
)
GROUP BY 1
