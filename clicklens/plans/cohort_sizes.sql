-- Users matched, active users, sessions and action rows for every valid task.
WITH m AS (SELECT task_id, count(*) AS users FROM {{user_cohort}} GROUP BY task_id),
     a AS (SELECT task_id, count(DISTINCT user_id) AS active_users, count(DISTINCT session_id) AS sessions,
                  count(*) AS actions
           FROM {{cohort_actions}} GROUP BY task_id)
SELECT p.task_id,
       CAST(coalesce(m.users, 0) AS BIGINT) AS users,
       CAST(coalesce(a.active_users, 0) AS BIGINT) AS active_users,
       CAST(coalesce(a.sessions, 0) AS BIGINT) AS sessions,
       CAST(coalesce(a.actions, 0) AS BIGINT) AS actions
FROM {{task_params}} p LEFT JOIN m ON m.task_id = p.task_id LEFT JOIN a ON a.task_id = p.task_id
WHERE p.valid
