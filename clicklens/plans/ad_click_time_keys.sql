-- Day, hour and minute keys of each parsed click in UTC.
SELECT topic_partition, log_offset, strftime(ts, '%Y%m%d') AS date, strftime(ts, '%Y%m%d%H') AS hour,
       strftime(ts, '%M') AS minute
FROM {{ad_clicks_parsed}}
