s AS (
    SELECT DISTINCT userId, sessionId, (ts - ((ts % 1000) + 1000) % 1000) // 1000 AS begin, CAST(trunc(length) AS BIGINT) AS secs
    FROM listen_log WHERE page = 'NextSong' AND userId <> ''
),
seconds AS (
    SELECT DISTINCT userId, sessionId, unnest(range(begin, least(begin + secs, coalesce((
        SELECT min(n.begin) FROM s n
        WHERE n.userId = s.userId AND n.sessionId IS NOT DISTINCT FROM s.sessionId AND n.begin > s.begin), begin + secs)))) AS second
    FROM s WHERE secs >= 1
),
n AS (SELECT userId, second, count(*) AS sessions FROM seconds GROUP BY ALL)
SELECT userId AS user_id, count(*) AS streamed_seconds, count(*) FILTER (WHERE sessions > 1) AS shared_seconds,
       max(sessions) AS most_sessions, make_timestamp(min(second) FILTER (WHERE sessions > 1) * 1000000) AS first_shared_at
FROM n GROUP BY userId HAVING max(sessions) > 1
