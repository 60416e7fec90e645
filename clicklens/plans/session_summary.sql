-- First and last time and the sorted distinct keywords of every cohort session.
SELECT task_id, session_id, min(action_time) AS start_time, max(action_time) AS end_time,
       coalesce(array_to_string(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword <> ''))), ','), '') AS search_keywords
FROM {{cohort_actions}}
GROUP BY task_id, session_id
