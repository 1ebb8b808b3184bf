v AS (
    SELECT artist_id, count(*) AS n FROM song_catalog
    GROUP BY artist_id, artist_name, artist_location, artist_latitude, artist_longitude
)
SELECT artist_id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS records
FROM v GROUP BY 1 HAVING count(*) > 1
