cls AS (
    SELECT CASE
        WHEN EXISTS (SELECT 1 FROM staging_songs s
                     WHERE e.song = s.title AND e.artist = s.artist_name AND abs(e.length - s.duration) < 2)
            THEN 'exact'
        WHEN EXISTS (SELECT 1 FROM staging_songs s
                     WHERE lower(trim(nfc_normalize(e.song))) = lower(trim(nfc_normalize(s.title)))
                       AND lower(trim(nfc_normalize(e.artist))) = lower(trim(nfc_normalize(s.artist_name)))
                       AND abs(e.length - s.duration) < 2)
            THEN 'normalized'
        ELSE 'none' END AS c
    FROM staging_events e WHERE e.page = 'NextSong'
)
SELECT count(*) FILTER (WHERE c = 'exact') AS exact_matched,
       count(*) FILTER (WHERE c = 'normalized') AS normalized_only,
       count(*) FILTER (WHERE c = 'none') AS unmatched
FROM cls
