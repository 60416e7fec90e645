-- Each start hour's quota of sessions, the lowest md5(seed:session_id) first.
WITH s AS (SELECT task_id, session_id, date_trunc('hour', start_time) AS start_hour,
                  row_number() OVER (PARTITION BY task_id, date_trunc('hour', start_time)
                                     ORDER BY md5('${seed}:' || session_id), session_id) AS rnk
           FROM {{session_metrics}})
SELECT s.task_id, s.session_id, s.start_hour
FROM s JOIN {{hourly_session_quota}} q ON q.task_id = s.task_id AND q.start_hour = s.start_hour
WHERE s.rnk <= q.quota
