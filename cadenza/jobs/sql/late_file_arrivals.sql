f AS (
    SELECT path, min(arrived_at) AS first_arrived_at,
           try_strptime(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d')::DATE AS file_date
    FROM landing_files WHERE starts_with(path, 'log_data/') GROUP BY 1
)
SELECT path, file_date, first_arrived_at,
       (epoch_us(first_arrived_at) - epoch_us(CAST(file_date + 1 AS TIMESTAMP))) / 3600000000.0 AS hours_late
FROM f
WHERE file_date IS NOT NULL
  AND (epoch_us(first_arrived_at) - epoch_us(CAST(file_date + 1 AS TIMESTAMP))) / 3600000000.0 > 24
