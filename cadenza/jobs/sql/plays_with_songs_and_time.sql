SELECT p.start_time, p.song_id, p.user_id, p.level, p.session_id, p.location, p.user_agent,
       s.title, s.artist_id, s.year, s.duration,
       t.hour, t.day, t.week, t.month, t.year AS time_year, t.weekday
FROM songplays p JOIN songs s ON p.song_id = s.song_id JOIN time t ON p.start_time = t.start_time
