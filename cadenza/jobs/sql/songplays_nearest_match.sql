p AS (
    SELECT row_number() OVER () AS pid, l.*,
           CAST(trunc(l.length) AS DECIMAL(18,0)) AS whole_length,
           make_timestamp(((l.ts - ((l.ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS start_time
    FROM listen_log l WHERE l.page = 'NextSong'
),
c AS (
    SELECT p.pid, s.song_id, s.artist_id, abs(p.length - s.duration) AS d
    FROM p JOIN song_catalog s
      ON p.song = s.title AND p.artist = s.artist_name
     AND abs(p.whole_length - CAST(trunc(s.duration) AS DECIMAL(18,0))) < 2
),
b AS (
    SELECT pid, arg_min(song_id, (d, song_id, artist_id)) AS song_id,
           arg_min(artist_id, (d, song_id, artist_id)) AS artist_id
    FROM c GROUP BY pid
)
SELECT p.start_time, p.userId AS user_id, p.sessionId AS session_id, p.itemInSession AS item_in_session,
       p.level, b.song_id, b.artist_id
FROM p LEFT JOIN b USING (pid)
