-- Clean clicks per ad in each event-time minute.
SELECT hour, minute, ad_id, count(*) AS click_count FROM {{ad_clean_keyed}} GROUP BY ALL
