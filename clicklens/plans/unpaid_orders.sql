-- Orders of a product that no payment of the same user for it follows.
WITH bought AS (
  SELECT row_number() OVER () AS n, * FROM (
    SELECT DISTINCT * FROM {{actions_ingest}} WHERE user_id IS NOT NULL
  )
), ordered AS (
  SELECT DISTINCT n, user_id, action_time, TRY_CAST(trim(piece) AS BIGINT) AS product_id
  FROM (SELECT *, unnest(string_split(order_product_ids, ',')) AS piece FROM bought)
  WHERE regexp_full_match(trim(piece), '[+-]?[0-9]+')
), paid AS (
  SELECT DISTINCT user_id, action_time, TRY_CAST(trim(piece) AS BIGINT) AS product_id
  FROM (SELECT *, unnest(string_split(pay_product_ids, ',')) AS piece FROM bought)
  WHERE regexp_full_match(trim(piece), '[+-]?[0-9]+')
)
SELECT user_id, product_id, count(*) AS orders, min(action_time) AS first_ordered_at, max(action_time) AS last_ordered_at
FROM ordered o
WHERE product_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM paid p WHERE p.user_id = o.user_id AND p.product_id = o.product_id AND p.action_time >= o.action_time
)
GROUP BY user_id, product_id
