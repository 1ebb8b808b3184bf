SELECT s.title, count(*) AS count FROM songplays p JOIN songs s ON p.song_id = s.song_id GROUP BY 1
