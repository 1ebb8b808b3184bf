n AS (
    SELECT CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week_start, song, artist, count(*) AS plays
    FROM (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL) GROUP BY ALL
),
chart AS (
    SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song, artist) AS rank, song, artist, plays
    FROM n QUALIFY rank <= 100
)
SELECT c.week_start, c.rank, c.song, c.artist, c.plays,
       max(p.rank) FILTER (WHERE p.week_start = c.week_start - 7) AS previous_rank, min(p.rank) AS peak_rank, count(*) AS weeks_on_chart
FROM chart c JOIN chart p ON p.song = c.song AND p.artist = c.artist AND p.week_start <= c.week_start
GROUP BY c.week_start, c.rank, c.song, c.artist, c.plays
