-- Orders and payments credited to the ad their user clicked last.
WITH clicks AS (SELECT * FROM {{ad_clean_clicks}}),
latest AS (SELECT user_id, CAST(ts AS TIMESTAMP) AS at, min(ad_id) AS ad_id FROM clicks GROUP BY ALL),
bought AS (
  SELECT DISTINCT * FROM {{actions_ingest}} WHERE order_product_ids IS NOT NULL OR pay_product_ids IS NOT NULL
), credited AS (
  SELECT l.ad_id, b.order_product_ids, b.pay_product_ids
  FROM bought b ASOF LEFT JOIN latest l ON b.user_id = l.user_id AND b.action_time >= l.at
)
SELECT ad_id, sum(clicks)::BIGINT AS clicks, sum(orders)::BIGINT AS orders, sum(payments)::BIGINT AS payments
FROM (
  SELECT ad_id, count(*) AS clicks, 0 AS orders, 0 AS payments FROM clicks GROUP BY ad_id
  UNION ALL
  SELECT ad_id, 0, count(order_product_ids), count(pay_product_ids) FROM credited GROUP BY ad_id
)
GROUP BY ad_id
