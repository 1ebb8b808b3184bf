wk AS (
    SELECT DISTINCT userId, CAST(date_trunc('week', CAST(start_time AS DATE)) AS DATE) AS week
    FROM staging_events WHERE userId IS NOT NULL AND userId <> ''
),
cohort AS (SELECT userId, min(week) AS cohort_week FROM wk GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INT) AS week_offset, s.cohort_size, count(*) AS active_users
FROM wk w JOIN cohort c USING (userId) JOIN sizes s USING (cohort_week)
GROUP BY 1, 2, 3
