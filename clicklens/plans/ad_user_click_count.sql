-- Clicks per day, user and ad over all parsed clicks.
SELECT date, user_id, ad_id, count(*) AS click_count FROM {{ad_keyed_clicks}} GROUP BY ALL
