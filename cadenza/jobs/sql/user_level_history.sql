r AS (
    SELECT userId, ts, level, start_time,
           lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS prev_level,
           row_number() OVER (PARTITION BY userId ORDER BY ts, level) AS rn
    FROM staging_events WHERE userId IS NOT NULL AND userId <> ''
),
s AS (SELECT userId, ts, level, start_time, rn FROM r WHERE rn = 1 OR prev_level IS DISTINCT FROM level),
t AS (SELECT userId, count(*) AS total FROM staging_events WHERE userId IS NOT NULL AND userId <> '' GROUP BY 1)
SELECT s.userId AS user_id, s.level, s.start_time AS valid_from,
       lead(s.start_time) OVER (PARTITION BY s.userId ORDER BY s.ts, s.level) AS valid_to,
       CAST(coalesce(lead(s.rn) OVER (PARTITION BY s.userId ORDER BY s.ts, s.level), t.total + 1) - s.rn AS BIGINT) AS events
FROM s JOIN t USING (userId)
