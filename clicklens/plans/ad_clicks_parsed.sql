-- Typed clicks of the distinct accepted messages.
SELECT topic_partition, log_offset, received_at, make_timestamp(ms * 1000) AS ts,
       parts[2] AS province, parts[3] AS city, uid AS user_id, aid AS ad_id
FROM {{ad_messages}} WHERE reason IS NULL
