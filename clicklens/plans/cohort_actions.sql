-- Typed action rows of each valid task's cohort inside the task's time range.
SELECT c.task_id, a.user_id, a.session_id, a.page_id, a.action_time, a.search_keyword,
       a.click_category_id, a.click_product_id, a.order_category_ids, a.order_product_ids,
       a.pay_category_ids, a.pay_product_ids
FROM {{actions_ingest}} a
JOIN {{user_cohort}} c ON a.user_id = c.user_id
JOIN {{task_params}} p ON p.task_id = c.task_id
WHERE (p.start_time IS NULL OR a.action_time >= p.start_time)
  AND (p.end_time IS NULL OR a.action_time <= p.end_time)
