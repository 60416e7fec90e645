-- Distinct ad-click messages split into fields, with the reason a line is rejected (null when accepted).
WITH d AS (SELECT DISTINCT ON (topic_partition, log_offset) * FROM ad_click_log ORDER BY topic_partition, log_offset),
s AS (SELECT *, string_split_regex(regexp_replace(value, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS parts FROM d),
f AS (
  SELECT *,
    CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS BIGINT) END AS ms,
    CASE WHEN regexp_full_match(parts[4], '[+-]?[0-9]+') THEN TRY_CAST(parts[4] AS BIGINT) END AS uid,
    CASE WHEN regexp_full_match(parts[5], '[+-]?[0-9]+') THEN TRY_CAST(parts[5] AS BIGINT) END AS aid
  FROM s
)
SELECT *,
  CASE WHEN len(parts) < 5 THEN 'too_few_fields'
       WHEN ms IS NULL OR ms NOT BETWEEN -62135596800000 AND 253402300799999 THEN 'bad_time'
       WHEN uid IS NULL THEN 'bad_user'
       WHEN aid IS NULL THEN 'bad_ad' END AS reason
FROM f
