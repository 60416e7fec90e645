-- Distinct messages that cannot be parsed, with their raw text.
SELECT topic_partition, log_offset, received_at, value, reason FROM {{ad_messages}} WHERE reason IS NOT NULL
