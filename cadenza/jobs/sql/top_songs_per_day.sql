per_title AS (
    SELECT CAST(p.start_time AS DATE) AS day, s.title, count(*) AS count
    FROM songplays p JOIN songs s ON p.song_id = s.song_id GROUP BY 1, 2
),
ranked AS (
    SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY count DESC, title ASC NULLS FIRST) AS INT) AS rank, title, count
    FROM per_title
)
SELECT * FROM ranked WHERE rank <= 5
