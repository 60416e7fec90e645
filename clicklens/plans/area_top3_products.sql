-- The three most clicked known products per sales area and task.
SELECT task_id, area, CAST(rnk AS INT) AS rank, product_id, click_count FROM (
  SELECT a.*, row_number() OVER (PARTITION BY a.task_id, a.area ORDER BY a.click_count DESC, a.product_id) AS rnk
  FROM {{area_product_clicks}} a WHERE a.product_id IN (SELECT product_id FROM product_info)
) WHERE rnk <= 3
