marks AS (
    SELECT userId, min(ts) FILTER (WHERE page = 'Cancellation Confirmation') AS mark_ts, min(ts) AS first_ts
    FROM staging_events WHERE userId IS NOT NULL AND userId <> '' GROUP BY 1
)
SELECT m.userId AS user_id,
       make_timestamp(((m.first_ts - ((m.first_ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS first_seen,
       make_timestamp(((m.mark_ts - ((m.mark_ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS churned_at,
       count(e.ts) FILTER (WHERE e.page = 'NextSong') AS plays,
       count(e.ts) FILTER (WHERE e.page = 'Thumbs Up') AS thumbs_up,
       count(e.ts) FILTER (WHERE e.page = 'Thumbs Down') AS thumbs_down,
       count(e.ts) FILTER (WHERE e.page = 'Roll Advert') AS adverts
FROM marks m LEFT JOIN staging_events e ON e.userId = m.userId AND e.ts <= m.mark_ts
WHERE m.mark_ts IS NOT NULL
GROUP BY 1, 2, 3
