-- Packed conversion text of every valid page task: from_to=rate items in step order joined by '|'.
WITH r AS (
  SELECT r.*, CASE WHEN from_views = 0 OR to_views = 0 THEN 0
                   ELSE (200000 * to_views + from_views) // (2 * from_views) END AS scaled
  FROM {{page_split_convert_rate}} r JOIN task t ON t.task_id = r.task_id WHERE t.task_type = 'page'
), t AS (
  SELECT *, rtrim(lpad(CAST(scaled % 100000 AS VARCHAR), 5, '0'), '0') AS frac FROM r
)
SELECT task_id,
       string_agg(from_page || '_' || to_page || '=' || CAST(scaled // 100000 AS VARCHAR) || '.' ||
                  CASE WHEN frac = '' THEN '0' ELSE frac END, '|' ORDER BY step) AS convert_rate
FROM t GROUP BY task_id
