SELECT e.song, e.artist, count(*) AS plays, count(DISTINCT e.userId) AS listeners
FROM staging_events e
WHERE e.page = 'NextSong' AND NOT EXISTS (
    SELECT 1 FROM staging_songs s
    WHERE e.song = s.title AND e.artist = s.artist_name AND abs(e.length - s.duration) < 2)
GROUP BY 1, 2
