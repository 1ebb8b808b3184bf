SELECT CAST(hour(p.start_time) AS INT) AS hour, p.level, count(DISTINCT p.rid) AS plays,
       CAST(sum(s.duration) AS DECIMAL(28,0)) AS total_usage
FROM (SELECT *, row_number() OVER () AS rid FROM songplays) p
LEFT JOIN songs s ON p.song_id = s.song_id
GROUP BY 1, 2
