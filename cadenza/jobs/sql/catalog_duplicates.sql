v AS (
    SELECT song_id, count(*) AS n FROM song_catalog
    GROUP BY num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name, song_id, title, duration, year
)
SELECT song_id, CAST(sum(n) AS BIGINT) AS records, count(*) AS versions, count(*) > 1 AS conflicting
FROM v GROUP BY 1 HAVING sum(n) > 1
