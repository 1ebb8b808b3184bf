gone AS (SELECT DISTINCT userId FROM listen_log WHERE page = 'Cancellation Confirmation' AND userId <> ''),
kept AS (SELECT * FROM staging_events WHERE userId IS NULL OR userId NOT IN (SELECT userId FROM gone))
SELECT 'staging_events' AS table_name, (SELECT count(*) FROM staging_events) AS rows_before, (SELECT count(*) FROM kept) AS rows_after
UNION ALL SELECT 'staging_songs', (SELECT count(*) FROM staging_songs), (SELECT count(*) FROM staging_songs)
UNION ALL SELECT 'songplays', (SELECT count(*) FROM songplays),
    (SELECT count(*) FROM songplays WHERE user_id IS NULL OR user_id NOT IN (SELECT userId FROM gone))
UNION ALL SELECT 'users', (SELECT count(*) FROM users),
    (SELECT count(*) FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM kept))
UNION ALL SELECT 'songs', (SELECT count(*) FROM songs), (SELECT count(*) FROM songs)
UNION ALL SELECT 'artists', (SELECT count(*) FROM artists), (SELECT count(*) FROM artists)
UNION ALL SELECT 'time', (SELECT count(*) FROM time), (SELECT count(DISTINCT start_time) FROM kept)
