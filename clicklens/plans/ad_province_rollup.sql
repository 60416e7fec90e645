-- Clean clicks per day, province and ad.
SELECT date, province, ad_id, CAST(sum(click_count) AS BIGINT) AS click_count FROM {{ad_stat}} GROUP BY ALL
