flagged AS (
    SELECT CAST(e.start_time AS DATE) AS day,
           EXISTS (SELECT 1 FROM staging_songs s
                   WHERE e.song = s.title AND e.artist = s.artist_name AND abs(e.length - s.duration) < 2) AS matched
    FROM staging_events e WHERE e.page = 'NextSong'
)
SELECT day, count(*) AS plays, count(*) FILTER (WHERE matched) AS matched,
       (count(*) FILTER (WHERE matched)) / count(*) AS rate
FROM flagged GROUP BY 1
