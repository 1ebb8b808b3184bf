SELECT CAST(start_time AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE status = 404) AS errors,
       (count(*) FILTER (WHERE status = 404)) / count(*) AS rate
FROM staging_events GROUP BY 1
