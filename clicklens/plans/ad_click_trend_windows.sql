-- Clean clicks per ad in every 60-minute window [start, start + 60 min) advanced by one minute.
WITH m AS (SELECT ad_id, time_bucket(INTERVAL 1 MINUTE, ts) AS minute, count(*) AS n
           FROM {{ad_clean_keyed}} GROUP BY ALL),
w AS (SELECT ad_id, minute - t.k * INTERVAL 1 MINUTE AS window_start, n FROM m, range(60) t(k))
SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end, ad_id, CAST(sum(n) AS BIGINT) AS click_count
FROM w GROUP BY window_start, ad_id
