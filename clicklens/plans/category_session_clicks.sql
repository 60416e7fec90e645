-- Clicks of each session in each category.
SELECT task_id, click_category_id AS category_id, session_id, count(*) AS click_count
FROM {{cohort_actions}} WHERE click_category_id IS NOT NULL GROUP BY ALL
