p AS (
    SELECT row_number() OVER () AS play, userId, song, artist, trunc(length) AS length,
           CAST(date_trunc('month', make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000)) AS DATE) AS month
    FROM (SELECT DISTINCT * FROM listen_log) WHERE page = 'NextSong' AND userId <> ''
),
heard AS (
    SELECT DISTINCT p.play, p.userId, p.month, s.artist_id
    FROM p JOIN staging_songs s ON p.song = s.title AND p.artist = s.artist_name AND abs(p.length - s.duration) < 2
    WHERE s.artist_id IS NOT NULL
),
parts AS (
    SELECT month, userId, artist_id, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY month, userId) AS part
    FROM heard GROUP BY month, userId, artist_id
)
SELECT month, artist_id, CAST(sum(n) AS BIGINT) AS plays, count(*) AS listeners,
       sum(part) / (SELECT count(DISTINCT userId) FROM heard h WHERE h.month = parts.month) AS payout_share
FROM parts GROUP BY month, artist_id
