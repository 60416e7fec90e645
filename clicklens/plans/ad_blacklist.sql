-- Users with more than the threshold clicks on one ad on one day.
SELECT DISTINCT user_id FROM {{ad_user_click_count}} WHERE click_count > ${threshold}
