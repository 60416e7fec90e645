-- Share of each task's cohort rows in each calendar hour.
WITH h AS (SELECT task_id, date_trunc('hour', action_time) AS hour, count(*) AS actions
           FROM {{cohort_actions}} GROUP BY ALL)
SELECT task_id, hour, actions, actions / sum(actions) OVER (PARTITION BY task_id) AS share FROM h
