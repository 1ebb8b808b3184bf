q1 AS (
    SELECT s.title AS k, count(*) AS v FROM songplays p JOIN songs s ON p.song_id = s.song_id
    GROUP BY s.title ORDER BY v DESC, k ASC NULLS FIRST LIMIT 5
),
q2 AS (
    SELECT CAST(t.hour AS VARCHAR) AS k, t.hour AS h, CAST(sum(s.duration) AS BIGINT) AS v
    FROM songplays p JOIN songs s ON p.song_id = s.song_id JOIN time t ON p.start_time = t.start_time
    GROUP BY t.hour ORDER BY v DESC NULLS FIRST, h ASC LIMIT 5
),
q3 AS (
    SELECT a.name AS k, CAST(sum(s.duration) AS BIGINT) AS v
    FROM songplays p JOIN songs s ON p.song_id = s.song_id JOIN artists a ON s.artist_id = a.artist_id
    GROUP BY a.name ORDER BY v DESC NULLS FIRST, k ASC NULLS FIRST LIMIT 5
),
q4 AS (
    SELECT u.user_id AS k, count(*) AS v FROM songplays p JOIN users u ON p.user_id = u.user_id
    GROUP BY u.user_id ORDER BY v DESC, k ASC LIMIT 5
)
SELECT 'top_songs' AS question, CAST(row_number() OVER (ORDER BY v DESC, k ASC NULLS FIRST) AS INT) AS rank, k AS label, CAST(v AS BIGINT) AS value FROM q1
UNION ALL
SELECT 'top_usage_hours', CAST(row_number() OVER (ORDER BY v DESC NULLS FIRST, h ASC) AS INT), k, v FROM q2
UNION ALL
SELECT 'top_artists', CAST(row_number() OVER (ORDER BY v DESC NULLS FIRST, k ASC NULLS FIRST) AS INT), k, v FROM q3
UNION ALL
SELECT 'top_users', CAST(row_number() OVER (ORDER BY v DESC, k ASC) AS INT), k, CAST(v AS BIGINT) FROM q4
