-- Views of each flow page over the previous one, rounded half up to 5 places from the exact fraction.
WITH p AS (
  SELECT task_id, step, page_id AS from_page, views AS from_views,
         lead(page_id) OVER (PARTITION BY task_id ORDER BY step) AS to_page,
         lead(views) OVER (PARTITION BY task_id ORDER BY step) AS to_views
  FROM {{page_views_in_flow}}
)
SELECT task_id, step, from_page, to_page, from_views, to_views,
       CASE WHEN from_views = 0 OR to_views = 0 THEN 0.0
            ELSE ((200000 * to_views + from_views) // (2 * from_views)) / 100000.0 END AS rate
FROM p WHERE to_page IS NOT NULL
