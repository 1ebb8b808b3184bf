SELECT e.song, e.artist, s.song_id, abs(e.length - s.duration) AS gap
FROM staging_events e JOIN staging_songs s
  ON e.song = s.title AND e.artist = s.artist_name AND abs(e.length - s.duration) < 2
WHERE e.page = 'NextSong'
