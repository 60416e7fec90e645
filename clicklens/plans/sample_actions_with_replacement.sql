-- Each hour's floored quota of rows drawn with replacement, by index into the (bucket, row md5) order.
WITH r AS (
  SELECT task_id, date_trunc('hour', action_time) AS hour, session_id, page_id, action_time, search_keyword,
         md5(concat_ws(chr(1), coalesce(CAST(user_id AS VARCHAR), chr(2)), coalesce(session_id, chr(2)),
             coalesce(CAST(page_id AS VARCHAR), chr(2)), coalesce(CAST(action_time AS VARCHAR), chr(2)),
             coalesce(search_keyword, chr(2)), coalesce(CAST(click_category_id AS VARCHAR), chr(2)),
             coalesce(CAST(click_product_id AS VARCHAR), chr(2)), coalesce(order_category_ids, chr(2)),
             coalesce(order_product_ids, chr(2)), coalesce(pay_category_ids, chr(2)),
             coalesce(pay_product_ids, chr(2)))) AS k
  FROM {{cohort_actions}}
), h AS (
  SELECT task_id, hour, count(*) AS rows FROM r GROUP BY ALL
), q AS (
  SELECT *, CAST((least(${n}, sum(rows) OVER (PARTITION BY task_id)) * rows) // sum(rows) OVER (PARTITION BY task_id) AS BIGINT) AS quota,
         (rows - 1) // ${bucket_rows} + 1 AS buckets
  FROM h
), o AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.task_id, r.hour
                                 ORDER BY (('0x' || substr(r.k, 1, 15))::BIGINT) % q.buckets, r.k) - 1 AS idx
  FROM r JOIN q USING (task_id, hour)
), d AS (
  SELECT task_id, hour, rows, CAST(unnest(range(1, quota + 1)) AS BIGINT) AS draw FROM q WHERE quota > 0
), di AS (
  SELECT task_id, hour, draw,
         ('0x' || substr(md5(concat_ws('|', '${seed}', CAST(task_id AS VARCHAR), strftime(hour, '%Y-%m-%d %H:%M:%S'),
                                        CAST(draw AS VARCHAR))), 1, 15))::BIGINT % rows AS idx
  FROM d
)
SELECT di.task_id, di.hour, CAST(di.draw AS INT) AS draw, o.session_id, o.page_id, o.action_time, o.search_keyword
FROM di JOIN o ON o.task_id = di.task_id AND o.hour = di.hour AND o.idx = di.idx
