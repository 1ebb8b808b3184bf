SELECT CAST(hour(p.start_time) AS INT) AS hour, CAST(sum(s.duration) AS DECIMAL(28,0)) AS total_usage
FROM songplays p JOIN songs s ON p.song_id = s.song_id GROUP BY 1
