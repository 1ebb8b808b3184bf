r AS (
    SELECT userId, CAST(epoch(start_time) AS BIGINT) AS s, page = 'NextSong' AS is_play
    FROM staging_events WHERE userId IS NOT NULL AND userId <> ''
),
g AS (
    SELECT *, CASE WHEN lag(s) OVER w IS NULL OR s - lag(s) OVER w > 1800 THEN 1 ELSE 0 END AS new
    FROM r WINDOW w AS (PARTITION BY userId ORDER BY s)
),
n AS (SELECT *, sum(new) OVER (PARTITION BY userId ORDER BY s RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT userId AS user_id, make_timestamp(min(s) * 1000000) AS session_start,
       make_timestamp((max(s) + 1800) * 1000000) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE is_play) AS plays
FROM n GROUP BY userId, sid
