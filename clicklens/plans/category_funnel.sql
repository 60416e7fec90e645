-- Clicks, orders and payments of every clicked category; an id listed twice in a row counts once.
WITH a AS {{cohort_actions}},
ids AS (
  SELECT task_id, click_category_id AS category_id, 'c' AS kind FROM a WHERE click_category_id IS NOT NULL
  UNION ALL
  SELECT task_id, category_id, 'o' FROM (
    SELECT task_id, unnest(list_distinct(list_filter(list_transform(string_split(order_category_ids, ','),
             lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN TRY_CAST(trim(x) AS BIGINT) END),
             lambda x: x IS NOT NULL))) AS category_id
    FROM a WHERE order_category_ids IS NOT NULL)
  UNION ALL
  SELECT task_id, category_id, 'p' FROM (
    SELECT task_id, unnest(list_distinct(list_filter(list_transform(string_split(pay_category_ids, ','),
             lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN TRY_CAST(trim(x) AS BIGINT) END),
             lambda x: x IS NOT NULL))) AS category_id
    FROM a WHERE pay_category_ids IS NOT NULL)
)
SELECT task_id, category_id, count_if(kind = 'c') AS click_count, count_if(kind = 'o') AS order_count,
       count_if(kind = 'p') AS pay_count
FROM ids GROUP BY ALL HAVING count_if(kind = 'c') > 0
