SELECT u.user_id, count(*) AS total
FROM songplays p JOIN users u ON p.user_id = u.user_id
GROUP BY u.user_id
ORDER BY total DESC, u.user_id ASC
LIMIT 5
