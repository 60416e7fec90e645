-- Per session of each task's cohort: actions, first and last time, duration in seconds.
SELECT task_id, session_id, count(*) AS steps, min(action_time) AS start_time, max(action_time) AS end_time,
       CAST(epoch(max(action_time)) - epoch(min(action_time)) AS BIGINT) AS duration_s
FROM {{cohort_actions}}
GROUP BY task_id, session_id
