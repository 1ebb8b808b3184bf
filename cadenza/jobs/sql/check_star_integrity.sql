SELECT 'time' AS relation, count(*) AS fact_rows,
       count(*) FILTER (WHERE start_time NOT IN (SELECT start_time FROM time)) AS orphans
FROM songplays WHERE start_time IS NOT NULL
UNION ALL
SELECT 'users', count(*), count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL))
FROM songplays WHERE user_id IS NOT NULL
UNION ALL
SELECT 'songs', count(*), count(*) FILTER (WHERE song_id NOT IN (SELECT song_id FROM songs WHERE song_id IS NOT NULL))
FROM songplays WHERE song_id IS NOT NULL
UNION ALL
SELECT 'artists', count(*), count(*) FILTER (WHERE artist_id NOT IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL))
FROM songplays WHERE artist_id IS NOT NULL
