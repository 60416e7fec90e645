-- Clicks per category in each task's cohort.
SELECT task_id, click_category_id AS category_id, count(*) AS click_count
FROM {{cohort_actions}} WHERE click_category_id IS NOT NULL GROUP BY ALL
