-- Raw action rows with a missing or malformed time, and the reason.
SELECT *, CASE WHEN action_time IS NULL THEN 'missing_time' ELSE 'bad_time' END AS reason
FROM user_visit_action
WHERE action_time IS NULL
   OR NOT regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
   OR try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NULL
