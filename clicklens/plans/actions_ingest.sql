-- Typed page actions: rows whose action_time is exactly yyyy-MM-dd HH:mm:ss and a real time.
SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, user_id, session_id, page_id,
       try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS action_time,
       search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids,
       pay_category_ids, pay_product_ids
FROM user_visit_action
WHERE regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
  AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
