q AS (
    SELECT userId, sessionId, ts, itemInSession, song, artist
    FROM (SELECT DISTINCT * FROM listen_log)
    WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
),
t AS (
    SELECT lag(song) OVER w AS from_song, lag(artist) OVER w AS from_artist, song AS to_song, artist AS to_artist
    FROM q WINDOW w AS (PARTITION BY userId, sessionId ORDER BY ts, itemInSession, song, artist)
)
SELECT from_song, from_artist, to_song, to_artist, count(*) AS count
FROM t WHERE from_song IS NOT NULL GROUP BY ALL
