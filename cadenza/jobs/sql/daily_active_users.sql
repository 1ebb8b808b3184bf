SELECT CAST(start_time AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT userId) FILTER (WHERE userId <> '') AS active_users,
       count(DISTINCT userId) FILTER (WHERE userId <> '' AND page = 'NextSong') AS listeners
FROM staging_events GROUP BY 1
