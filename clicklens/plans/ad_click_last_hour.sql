-- Per-minute clean clicks per ad in the 60 minutes before the minute following the last click.
WITH c AS {{ad_clean_keyed}},
a AS (SELECT date_trunc('minute', max(ts)) + INTERVAL 1 MINUTE AS as_of FROM c)
SELECT hour, minute, ad_id, count(*) AS click_count
FROM c, a WHERE c.ts >= a.as_of - INTERVAL 60 MINUTE AND c.ts < a.as_of
GROUP BY ALL
