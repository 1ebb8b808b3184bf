e AS (
    SELECT userId, CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month, ts,
           CASE WHEN page = 'Cancellation Confirmation' THEN 2 WHEN level = 'paid' THEN 1 ELSE 0 END AS status
    FROM listen_log WHERE userId <> ''
),
m AS (SELECT DISTINCT month FROM e),
s AS (
    SELECT month, userId,
           (SELECT arg_max(status, (ts, status)) FROM e WHERE e.userId = u.userId AND e.month < m.month) AS before,
           (SELECT arg_max(status, (ts, status)) FROM e WHERE e.userId = u.userId AND e.month <= m.month) AS after
    FROM m, (SELECT DISTINCT userId FROM e) u
)
SELECT month, count(*) FILTER (WHERE before = 1) AS opening_paid,
       count(*) FILTER (WHERE before IS NULL AND after = 1) AS joined,
       count(*) FILTER (WHERE before = 0 AND after = 1) AS upgraded,
       count(*) FILTER (WHERE before = 2 AND after = 1) AS returned,
       count(*) FILTER (WHERE before = 1 AND after = 0) AS downgraded,
       count(*) FILTER (WHERE before = 1 AND after = 2) AS cancelled,
       count(*) FILTER (WHERE after = 1) AS closing_paid
FROM s GROUP BY month
