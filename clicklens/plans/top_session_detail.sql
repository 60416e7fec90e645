-- Every cohort row of the sessions leading a task's top categories, each session once.
SELECT a.* FROM {{cohort_actions}} a
WHERE (a.task_id, a.session_id) IN (SELECT (task_id, session_id) FROM {{top10_category_session}})
