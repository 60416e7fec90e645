-- Clicks per sales area and product in each valid task's time range, with the matched city names.
WITH c AS (
  SELECT p.task_id, u.city, a.click_product_id AS product_id
  FROM {{actions_ingest}} a
  JOIN user_info u ON u.user_id = a.user_id
  JOIN {{task_params}} p ON p.valid
   AND (p.start_time IS NULL OR a.action_time >= p.start_time)
   AND (p.end_time IS NULL OR a.action_time <= p.end_time)
  WHERE a.click_product_id IS NOT NULL
)
SELECT c.task_id, ci.area, c.product_id, array_to_string(list_sort(list_distinct(list(ci.city_name))), ',') AS city_names,
       count(*) AS click_count
FROM c JOIN city_info ci ON ci.city_name = c.city
GROUP BY c.task_id, ci.area, c.product_id
