SELECT userId AS user_id, sessionId AS session_id, min(start_time) AS first_start, max(start_time) AS last_start,
       CAST(epoch(max(start_time)) - epoch(min(start_time)) AS BIGINT) AS seconds,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT (song, artist)) FILTER (WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL) AS distinct_songs
FROM staging_events GROUP BY 1, 2
