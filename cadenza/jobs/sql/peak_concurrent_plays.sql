p AS (
    SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong'
),
s AS (
    SELECT userId, sessionId, (ts - ((ts % 1000) + 1000) % 1000) // 1000 AS begin, CAST(trunc(length) AS BIGINT) AS secs FROM p
),
spans AS (
    SELECT begin, least(begin + secs, coalesce((
        SELECT min(n.begin) FROM s n
        WHERE n.userId IS NOT DISTINCT FROM s.userId AND n.sessionId IS NOT DISTINCT FROM s.sessionId AND n.begin > s.begin), begin + secs)) AS finish
    FROM s WHERE secs >= 1
),
streaming AS (
    SELECT second, count(*) AS n FROM (SELECT unnest(range(begin, finish)) AS second FROM spans) GROUP BY second
)
SELECT CAST(make_timestamp(second * 1000000) AS DATE) AS day, max(n) AS peak_plays,
       make_timestamp(arg_min(second, (-n, second)) * 1000000) AS peak_at
FROM streaming GROUP BY 1
