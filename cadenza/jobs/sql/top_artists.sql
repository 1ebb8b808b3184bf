SELECT a.name, CAST(sum(s.duration) AS DECIMAL(28,0)) AS total_duration
FROM songplays p
JOIN songs s ON p.song_id = s.song_id
JOIN artists a ON s.artist_id = a.artist_id
GROUP BY a.name
ORDER BY total_duration DESC NULLS FIRST, a.name ASC NULLS FIRST
LIMIT 5
