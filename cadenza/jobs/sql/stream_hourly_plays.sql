SELECT date_trunc('hour', start_time) AS window_start,
       date_trunc('hour', start_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS plays,
       count(DISTINCT userId) FILTER (WHERE userId <> '') AS listeners
FROM staging_events WHERE page = 'NextSong' GROUP BY 1, 2
