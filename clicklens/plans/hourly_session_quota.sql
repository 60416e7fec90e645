-- Largest-remainder split of min(n, sessions) sample slots over session start hours.
WITH h AS (SELECT task_id, date_trunc('hour', start_time) AS start_hour, count(*) AS sessions
           FROM {{session_metrics}} GROUP BY ALL),
t AS (SELECT *, sum(sessions) OVER (PARTITION BY task_id) AS total FROM h),
f AS (SELECT *, least(${n}, total) AS m, (least(${n}, total) * sessions) // total AS fl,
             (least(${n}, total) * sessions) % total AS rem FROM t),
r AS (SELECT *, m - sum(fl) OVER (PARTITION BY task_id) AS slots,
             row_number() OVER (PARTITION BY task_id ORDER BY rem DESC, start_hour) AS rnk FROM f)
SELECT task_id, start_hour, sessions, CAST(fl + CASE WHEN rnk <= slots THEN 1 ELSE 0 END AS BIGINT) AS quota FROM r
