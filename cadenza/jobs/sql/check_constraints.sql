SELECT 'staging_events' AS table_name, 'artist' AS column_name, count(*) FILTER (WHERE artist IS NULL) AS null_count, count(*) FILTER (WHERE strlen(artist) > 200) AS over_length_count, (count(*) FILTER (WHERE strlen(artist) > 200) > 0) AS blocking FROM listen_log
UNION ALL
SELECT 'staging_events' AS table_name, 'auth' AS column_name, count(*) FILTER (WHERE auth IS NULL) AS null_count, count(*) FILTER (WHERE strlen(auth) > 200) AS over_length_count, (count(*) FILTER (WHERE strlen(auth) > 200) > 0) AS blocking FROM listen_log
UNION ALL
SELECT 'staging_events' AS table_name, 'firstName' AS column_name, count(*) FILTER (WHERE firstName IS NULL) AS null_count, count(*) FILTER (WHERE strlen(firstName) > 200) AS over_length_count, (count(*) FILTER (WHERE strlen(firstName) > 200) > 0) AS blocking FROM listen_log
UNION ALL
SELECT 'staging_events' AS table_name, 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS null_count, count(*) FILTER (WHERE strlen(gender) > 200) AS over_length_count, (count(*) FILTER (WHERE strlen(gender) > 200) > 0) AS blocking FROM listen_log
UNION ALL
SELECT 'staging_events' AS table_name, 'itemInSession' AS column_name, count(*) FILTER (WHERE itemInSession IS NULL) AS null_count, CAST(0 AS BIGINT) AS over_length_count, (CAST(0 AS BIGINT) > 0) AS blocking FROM listen_log
UNION ALL
SELECT 'staging_events' AS table_name, 'lastName' AS column_name, count(*) FILTER (WHERE lastName IS NULL) AS null_count, count(*) FILTER (WHERE strlen(lastName) > 200) AS over_length_count, (count(*) FILTER (WHERE strlen(lastName) > 200) > 0) AS blocking FROM listen_log
UNION ALL
SELECT 'staging_events' AS table_name, 'length' AS column_name, count(*) FILTER (WHERE length IS NULL) AS null_count, CAST(0 AS BIGINT) AS over_length_count, (CAST(0 AS BIGINT) > 0) AS blocking FROM listen_log
UNION ALL
SELECT 'staging_events' AS table_name, 'level' AS column_name, count(*) FILTER (WHERE level IS NULL) AS null_count, count(*) FILTER (WHERE strlen(level) > 200) AS over_length_count, (count(*) FILTER (WHERE strlen(level) > 200) > 0) AS blocking FROM listen_log
UNION ALL
SELECT 'staging_events' AS table_name, 'location' AS column_name, count(*) FILTER (WHERE location IS NULL) AS null_count, count(*) FILTER (WHERE strlen(location) > 200) AS over_length_count, (count(*) FILTER (WHERE strlen(location) > 200) > 0) AS blocking FROM listen_log
UNION ALL
SELECT 'staging_events' AS table_name, 'method' AS column_name, count(*) FILTER (WHERE method IS NULL) AS null_count, count(*) FILTER (WHERE strlen(method) > 200) AS over_length_count, (count(*) FILTER (WHERE strlen(method) > 200) > 0) AS blocking FROM listen_log
UNION ALL
SELECT 'staging_events' AS table_name, 'page' AS column_name, count(*) FILTER (WHERE page IS NULL) AS null_count, count(*) FILTER (WHERE strlen(page) > 200) AS over_length_count, (count(*) FILTER (WHERE strlen(page) > 200) > 0) AS blocking FROM listen_log
UNION ALL
SELECT 'staging_events' AS table_name, 'registration' AS column_name, count(*) FILTER (WHERE registration IS NULL) AS null_count, CAST(0 AS BIGINT) AS over_length_count, (CAST(0 AS BIGINT) > 0) AS blocking FROM listen_log
UNION ALL
SELECT 'staging_events' AS table_name, 'sessionId' AS column_name, count(*) FILTER (WHERE sessionId IS NULL) AS null_count, CAST(0 AS BIGINT) AS over_length_count, (CAST(0 AS BIGINT) > 0) AS blocking FROM listen_log
UNION ALL
SELECT 'staging_events' AS table_name, 'song' AS column_name, count(*) FILTER (WHERE song IS NULL) AS null_count, count(*) FILTER (WHERE strlen(song) > 200) AS over_length_count, (count(*) FILTER (WHERE strlen(song) > 200) > 0) AS blocking FROM listen_log
UNION ALL
SELECT 'staging_events' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS null_count, CAST(0 AS BIGINT) AS over_length_count, (CAST(0 AS BIGINT) > 0) AS blocking FROM listen_log
UNION ALL
SELECT 'staging_events' AS table_name, 'ts' AS column_name, count(*) FILTER (WHERE ts IS NULL) AS null_count, CAST(0 AS BIGINT) AS over_length_count, (CAST(0 AS BIGINT) > 0 OR count(*) FILTER (WHERE ts IS NULL) > 0) AS blocking FROM listen_log
UNION ALL
SELECT 'staging_events' AS table_name, 'userAgent' AS column_name, count(*) FILTER (WHERE userAgent IS NULL) AS null_count, count(*) FILTER (WHERE strlen(userAgent) > 200) AS over_length_count, (count(*) FILTER (WHERE strlen(userAgent) > 200) > 0) AS blocking FROM listen_log
UNION ALL
SELECT 'staging_events' AS table_name, 'userId' AS column_name, count(*) FILTER (WHERE userId IS NULL) AS null_count, count(*) FILTER (WHERE strlen(userId) > 200) AS over_length_count, (count(*) FILTER (WHERE strlen(userId) > 200) > 0) AS blocking FROM listen_log
UNION ALL
SELECT 'staging_songs' AS table_name, 'num_songs' AS column_name, count(*) FILTER (WHERE num_songs IS NULL) AS null_count, CAST(0 AS BIGINT) AS over_length_count, (CAST(0 AS BIGINT) > 0) AS blocking FROM song_catalog
UNION ALL
SELECT 'staging_songs' AS table_name, 'artist_id' AS column_name, count(*) FILTER (WHERE artist_id IS NULL) AS null_count, count(*) FILTER (WHERE strlen(artist_id) > 200) AS over_length_count, (count(*) FILTER (WHERE strlen(artist_id) > 200) > 0) AS blocking FROM song_catalog
UNION ALL
SELECT 'staging_songs' AS table_name, 'artist_latitude' AS column_name, count(*) FILTER (WHERE artist_latitude IS NULL) AS null_count, count(*) FILTER (WHERE strlen(artist_latitude) > 200) AS over_length_count, (count(*) FILTER (WHERE strlen(artist_latitude) > 200) > 0) AS blocking FROM song_catalog
UNION ALL
SELECT 'staging_songs' AS table_name, 'artist_longitude' AS column_name, count(*) FILTER (WHERE artist_longitude IS NULL) AS null_count, count(*) FILTER (WHERE strlen(artist_longitude) > 200) AS over_length_count, (count(*) FILTER (WHERE strlen(artist_longitude) > 200) > 0) AS blocking FROM song_catalog
UNION ALL
SELECT 'staging_songs' AS table_name, 'artist_location' AS column_name, count(*) FILTER (WHERE artist_location IS NULL) AS null_count, count(*) FILTER (WHERE strlen(artist_location) > 200) AS over_length_count, (count(*) FILTER (WHERE strlen(artist_location) > 200) > 0) AS blocking FROM song_catalog
UNION ALL
SELECT 'staging_songs' AS table_name, 'artist_name' AS column_name, count(*) FILTER (WHERE artist_name IS NULL) AS null_count, count(*) FILTER (WHERE strlen(artist_name) > 200) AS over_length_count, (count(*) FILTER (WHERE strlen(artist_name) > 200) > 0) AS blocking FROM song_catalog
UNION ALL
SELECT 'staging_songs' AS table_name, 'song_id' AS column_name, count(*) FILTER (WHERE song_id IS NULL) AS null_count, count(*) FILTER (WHERE strlen(song_id) > 200) AS over_length_count, (count(*) FILTER (WHERE strlen(song_id) > 200) > 0) AS blocking FROM song_catalog
UNION ALL
SELECT 'staging_songs' AS table_name, 'title' AS column_name, count(*) FILTER (WHERE title IS NULL) AS null_count, count(*) FILTER (WHERE strlen(title) > 200) AS over_length_count, (count(*) FILTER (WHERE strlen(title) > 200) > 0) AS blocking FROM song_catalog
UNION ALL
SELECT 'staging_songs' AS table_name, 'duration' AS column_name, count(*) FILTER (WHERE duration IS NULL) AS null_count, CAST(0 AS BIGINT) AS over_length_count, (CAST(0 AS BIGINT) > 0) AS blocking FROM song_catalog
UNION ALL
SELECT 'staging_songs' AS table_name, 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS null_count, CAST(0 AS BIGINT) AS over_length_count, (CAST(0 AS BIGINT) > 0) AS blocking FROM song_catalog
