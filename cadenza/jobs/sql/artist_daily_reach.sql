SELECT CAST(start_time AS DATE) AS day, artist_id, count(*) AS plays,
       count(DISTINCT user_id) FILTER (WHERE user_id <> '') AS listeners
FROM songplays WHERE artist_id IS NOT NULL GROUP BY 1, 2
