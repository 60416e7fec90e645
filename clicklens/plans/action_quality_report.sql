-- Per arrival day: rows, repeated copies, null and unknown users, bad times and late rows.
WITH g AS (
  SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id,
         click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids,
         count(*) AS copies
  FROM user_visit_action
  GROUP BY ALL
), r AS (
  SELECT g.*, u.user_id IS NOT NULL AS known,
         CASE WHEN regexp_full_match(g.action_time, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
              THEN try_strptime(g.action_time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM g LEFT JOIN (SELECT DISTINCT user_id FROM user_info WHERE user_id IS NOT NULL) u ON g.user_id = u.user_id
)
SELECT date,
       CAST(sum(copies) AS BIGINT) AS rows,
       CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
       CAST(sum(CASE WHEN user_id IS NULL THEN copies ELSE 0 END) AS BIGINT) AS null_user_rows,
       CAST(sum(CASE WHEN user_id IS NOT NULL AND NOT known THEN copies ELSE 0 END) AS BIGINT) AS unknown_user_rows,
       CAST(sum(CASE WHEN ts IS NULL THEN copies ELSE 0 END) AS BIGINT) AS bad_time_rows,
       CAST(sum(CASE WHEN CAST(ts AS DATE) < CAST(try_strptime(date, '%Y-%m-%d') AS DATE) THEN copies ELSE 0 END) AS BIGINT) AS late_rows
FROM r
GROUP BY date
