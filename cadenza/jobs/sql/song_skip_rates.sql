p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong'),
f AS (
    SELECT song, artist, ts, trunc(length) AS secs, (
        SELECT min(n.ts) FROM p n
        WHERE n.userId IS NOT DISTINCT FROM p.userId AND n.sessionId IS NOT DISTINCT FROM p.sessionId AND n.ts > p.ts) AS next
    FROM p WHERE song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL
)
SELECT song, artist, count(*) AS plays, count(next) AS followed,
       count(*) FILTER (WHERE next - ts < secs * 1000) AS skipped,
       CASE WHEN count(next) > 0 THEN count(*) FILTER (WHERE next - ts < secs * 1000) / count(next) END AS skip_rate
FROM f GROUP BY song, artist
