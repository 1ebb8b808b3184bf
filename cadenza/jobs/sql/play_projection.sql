SELECT start_time, userId AS user_id, level, sessionId AS session_id, location, userAgent AS user_agent
FROM staging_events WHERE page = 'NextSong'
