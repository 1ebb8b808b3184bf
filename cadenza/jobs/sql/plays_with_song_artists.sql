SELECT s.artist_id, p.song_id, p.start_time, p.user_id, p.level, p.session_id, p.location, p.user_agent,
       s.title, s.year, s.duration, a.name, a.location AS artist_location, a.latitude, a.longitude
FROM songplays p JOIN songs s ON p.song_id = s.song_id JOIN artists a ON s.artist_id = a.artist_id
