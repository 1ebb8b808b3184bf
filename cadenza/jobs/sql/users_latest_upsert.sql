k AS (
    SELECT *, (ts, level IS NOT NULL, level, firstName IS NOT NULL, firstName,
               lastName IS NOT NULL, lastName, gender IS NOT NULL, gender) AS rank_key
    FROM staging_events WHERE userId IS NOT NULL AND userId <> ''
)
SELECT userId AS user_id,
       arg_max_null(firstName, rank_key) AS first_name,
       arg_max_null(lastName, rank_key) AS last_name,
       arg_max_null(gender, rank_key) AS gender,
       arg_max_null(level, rank_key) AS level,
       min(start_time) AS first_seen, max(start_time) AS last_seen
FROM k GROUP BY 1
