latest AS (
    SELECT path, max(arrived_at) AS arrived_at FROM landing_files
    WHERE starts_with(path, 'log_data/') OR starts_with(path, 'song_data/') GROUP BY 1
)
SELECT l.line_id, l.path, l.line_no, l.body
FROM landing_files l JOIN latest USING (path, arrived_at)
