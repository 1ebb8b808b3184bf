staging_events AS (
    SELECT artist, auth, firstName, gender, itemInSession, lastName,
           CAST(trunc(length) AS DECIMAL(18,0)) AS length,
           level, location, method, page,
           CAST(trunc(registration) AS BIGINT) AS registration,
           sessionId, song, status, ts, userAgent, userId,
           make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS start_time
    FROM listen_log
),
staging_songs AS (
    SELECT num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name,
           song_id, title, CAST(trunc(duration) AS DECIMAL(18,0)) AS duration, year
    FROM song_catalog
),
songplays AS (
    SELECT e.start_time, e.userId AS user_id, e.level, s.song_id, s.artist_id,
           e.sessionId AS session_id, e.location, e.userAgent AS user_agent
    FROM staging_events e
    LEFT JOIN staging_songs s
      ON e.song = s.title AND e.artist = s.artist_name AND abs(e.length - s.duration) < 2
    WHERE e.page = 'NextSong'
),
users AS (
    SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
    FROM staging_events
),
songs AS (
    SELECT DISTINCT song_id, title, artist_id, year, duration FROM staging_songs
),
artists AS (
    SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude
    FROM staging_songs
),
time AS (
    SELECT start_time,
           CAST(hour(start_time) AS INT) AS hour,
           CAST(day(start_time) AS INT) AS day,
           CAST(weekofyear(start_time) AS INT) AS week,
           CAST(month(start_time) AS INT) AS month,
           CAST(year(start_time) AS INT) AS year,
           CAST(dayofweek(start_time) AS INT) AS weekday
    FROM (SELECT DISTINCT start_time FROM staging_events)
)
