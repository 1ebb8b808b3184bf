SELECT p.user_id, p.start_time, p.level, p.song_id, p.artist_id, p.session_id, p.location, p.user_agent,
       u.first_name, u.last_name, u.gender, u.level AS user_level
FROM songplays p JOIN users u ON p.user_id = u.user_id
