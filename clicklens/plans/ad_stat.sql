-- Clean clicks per day, province, city and ad.
SELECT date, province, city, ad_id, count(*) AS click_count FROM {{ad_clean_keyed}} GROUP BY ALL
