SELECT location, count(*) AS plays, count(DISTINCT userId) FILTER (WHERE userId <> '') AS listeners
FROM listen_log WHERE page = 'NextSong' GROUP BY 1
