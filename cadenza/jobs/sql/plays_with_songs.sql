SELECT p.song_id, p.start_time, p.user_id, p.level, p.session_id, p.location, p.user_agent,
       s.title, s.artist_id, s.year, s.duration
FROM songplays p JOIN songs s ON p.song_id = s.song_id
