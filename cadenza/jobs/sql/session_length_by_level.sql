s AS (
    SELECT userId, sessionId, arg_min(level, (ts, level)) AS level,
           max((ts - ((ts % 1000) + 1000) % 1000) // 1000) - min((ts - ((ts % 1000) + 1000) % 1000) // 1000) AS seconds,
           count(*) FILTER (WHERE page = 'NextSong') AS plays
    FROM listen_log WHERE userId IS NOT NULL AND userId <> '' GROUP BY 1, 2
)
SELECT level, count(*) AS sessions, avg(seconds) AS avg_seconds, avg(plays) AS avg_plays FROM s GROUP BY 1
