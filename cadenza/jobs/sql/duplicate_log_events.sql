SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
       registration, sessionId, song, status, ts, userAgent, userId, count(*) AS copies
FROM listen_log
GROUP BY ALL
HAVING count(*) > 1
