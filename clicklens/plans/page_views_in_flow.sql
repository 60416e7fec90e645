-- Cohort rows on each page of each valid task's flow, one row per flow position.
WITH f AS (
  SELECT task_id, CAST(generate_subscripts(page_flow, 1) AS INT) AS step, unnest(page_flow) AS page_id
  FROM {{task_params}} WHERE valid AND len(page_flow) >= 2
), v AS (
  SELECT task_id, page_id, count(*) AS views FROM {{cohort_actions}} GROUP BY ALL
)
SELECT f.task_id, f.step, f.page_id, CAST(coalesce(v.views, 0) AS BIGINT) AS views
FROM f LEFT JOIN v ON v.task_id = f.task_id AND v.page_id = f.page_id
