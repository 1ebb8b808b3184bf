SELECT p.user_id, count(*) AS total
FROM songplays p
WHERE p.user_id IN (SELECT user_id FROM users)
GROUP BY p.user_id
ORDER BY total DESC, p.user_id ASC
LIMIT 5
