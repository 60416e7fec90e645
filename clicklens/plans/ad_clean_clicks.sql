-- Parsed clicks of users not on the final blacklist.
SELECT topic_partition, log_offset, received_at, ts, province, city, user_id, ad_id FROM {{ad_clean_keyed}}
