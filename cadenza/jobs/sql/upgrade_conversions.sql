marks AS (
    SELECT userId, min(ts) FILTER (WHERE page = 'Submit Upgrade') AS mark_ts, min(ts) AS first_ts
    FROM staging_events WHERE userId IS NOT NULL AND userId <> '' GROUP BY 1
)
SELECT m.userId AS user_id,
       make_timestamp(((m.first_ts - ((m.first_ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS first_seen,
       make_timestamp(((m.mark_ts - ((m.mark_ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS upgraded_at,
       (SELECT count(*) FROM staging_events e WHERE e.userId = m.userId AND e.page = 'NextSong' AND e.ts < m.mark_ts) AS plays_before
FROM marks m WHERE m.mark_ts IS NOT NULL
