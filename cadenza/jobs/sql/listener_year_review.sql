p AS (
    SELECT DISTINCT listen_log.*, CAST(make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS DATE) AS day
    FROM listen_log WHERE page = 'NextSong' AND userId <> ''
),
days AS (
    SELECT userId, year(day) AS year, day - CAST(row_number() OVER (PARTITION BY userId, year(day) ORDER BY day) AS INT) AS run
    FROM (SELECT DISTINCT userId, day FROM p)
),
streaks AS (SELECT userId, year, max(n) AS longest FROM (SELECT userId, year, count(*) AS n FROM days GROUP BY userId, year, run) GROUP BY userId, year),
artists_heard AS (
    SELECT userId, year(day) AS year, artist, row_number() OVER (PARTITION BY userId, year(day) ORDER BY count(*) DESC, encode(artist)) AS place
    FROM p WHERE artist IS NOT NULL GROUP BY userId, year(day), artist
),
songs_heard AS (
    SELECT userId, year(day) AS year, song, artist,
           row_number() OVER (PARTITION BY userId, year(day) ORDER BY count(*) DESC, encode(song), encode(artist)) AS place
    FROM p WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY userId, year(day), song, artist
)
SELECT p.userId AS user_id, CAST(year(p.day) AS INT) AS year, count(*) AS plays,
       CAST(coalesce(sum(trunc(p.length)), 0) AS BIGINT) AS seconds,
       any_value(a.artist) AS top_artist, any_value(s.song) AS top_song, any_value(s.artist) AS top_song_artist,
       CAST(any_value(k.longest) AS INT) AS longest_streak_days
FROM p
LEFT JOIN artists_heard a ON a.userId = p.userId AND a.year = year(p.day) AND a.place = 1
LEFT JOIN songs_heard s ON s.userId = p.userId AND s.year = year(p.day) AND s.place = 1
JOIN streaks k ON k.userId = p.userId AND k.year = year(p.day)
GROUP BY p.userId, year(p.day)
