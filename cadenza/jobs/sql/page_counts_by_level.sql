SELECT page, level, count(*) AS events, count(DISTINCT userId) AS users
FROM listen_log GROUP BY 1, 2
