-- Keyed clicks of users not on the final blacklist.
SELECT * FROM {{ad_keyed_clicks}} WHERE user_id NOT IN (SELECT user_id FROM {{ad_blacklist}})
