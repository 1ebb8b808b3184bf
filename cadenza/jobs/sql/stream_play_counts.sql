SELECT song, artist, count(*) AS plays FROM listen_log WHERE page = 'NextSong' GROUP BY 1, 2
