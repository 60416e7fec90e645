-- Parsed clicks with their UTC day, hour and minute keys.
SELECT *, strftime(ts, '%Y%m%d') AS date, strftime(ts, '%Y%m%d%H') AS hour, strftime(ts, '%M') AS minute
FROM {{ad_clicks_parsed}}
