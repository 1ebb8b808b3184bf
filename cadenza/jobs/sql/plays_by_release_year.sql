SELECT s.year, count(*) AS plays, count(DISTINCT s.song_id) AS songs
FROM songplays p JOIN songs s ON p.song_id = s.song_id GROUP BY 1
