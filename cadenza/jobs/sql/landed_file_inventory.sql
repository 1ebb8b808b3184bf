per AS (SELECT path, arrived_at, count(*) AS n FROM landing_files GROUP BY 1, 2),
g AS (SELECT path, count(*) AS landings, max(arrived_at) AS last_arrived_at, arg_max(n, arrived_at) AS lines FROM per GROUP BY 1)
SELECT path,
       CASE WHEN starts_with(path, 'log_data/') THEN 'log' WHEN starts_with(path, 'song_data/') THEN 'song' ELSE 'other' END AS kind,
       landings, last_arrived_at, CAST(lines AS BIGINT) AS lines
FROM g
