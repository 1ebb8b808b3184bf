SELECT t.hour, CAST(sum(s.duration) AS DECIMAL(28,0)) AS total_usage
FROM songplays p
JOIN songs s ON p.song_id = s.song_id
JOIN time t ON p.start_time = t.start_time
GROUP BY t.hour
ORDER BY total_usage DESC NULLS FIRST, t.hour ASC
LIMIT 5
