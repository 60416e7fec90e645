-- The ten products most closely tied to each product by sessions that click both.
WITH clicked AS (
  SELECT DISTINCT session_id, click_product_id AS product_id
  FROM {{actions_ingest}} WHERE click_product_id IN (SELECT product_id FROM product_info)
), sessions AS (SELECT product_id, count(*) AS n FROM clicked GROUP BY product_id),
together AS (
  SELECT x.product_id, y.product_id AS other_product_id, count(*) AS sessions_together
  FROM clicked x JOIN clicked y ON x.session_id = y.session_id AND x.product_id <> y.product_id
  GROUP BY ALL
)
SELECT t.product_id,
       CAST(row_number() OVER (PARTITION BY t.product_id ORDER BY sessions_together / (a.n + b.n - sessions_together) DESC,
                               sessions_together DESC, other_product_id) AS INT) AS rank,
       other_product_id, sessions_together, sessions_together / (a.n + b.n - sessions_together) AS similarity
FROM together t JOIN sessions a USING (product_id) JOIN sessions b ON b.product_id = other_product_id
QUALIFY rank <= 10
