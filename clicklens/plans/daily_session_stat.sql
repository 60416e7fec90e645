-- Session length and depth shares per calendar day of session start, over all typed actions.
WITH m AS (
  SELECT session_id, count(*) AS steps, min(action_time) AS start_time,
         CAST(epoch(max(action_time)) - epoch(min(action_time)) AS BIGINT) AS duration_s
  FROM {{actions_ingest}} GROUP BY session_id
)
SELECT CAST(start_time AS DATE) AS day, count(*) AS session_count,
  count_if(duration_s BETWEEN 1 AND 3) / count(*) AS period_1s_3s, count_if(duration_s BETWEEN 4 AND 6) / count(*) AS period_4s_6s,
  count_if(duration_s BETWEEN 7 AND 9) / count(*) AS period_7s_9s, count_if(duration_s BETWEEN 10 AND 30) / count(*) AS period_10s_30s,
  count_if(duration_s BETWEEN 31 AND 59) / count(*) AS period_30s_60s, count_if(duration_s BETWEEN 60 AND 179) / count(*) AS period_1m_3m,
  count_if(duration_s BETWEEN 180 AND 599) / count(*) AS period_3m_10m, count_if(duration_s BETWEEN 600 AND 1799) / count(*) AS period_10m_30m,
  count_if(duration_s >= 1800) / count(*) AS period_30m,
  count_if(steps BETWEEN 1 AND 3) / count(*) AS step_1_3, count_if(steps BETWEEN 4 AND 6) / count(*) AS step_4_6,
  count_if(steps BETWEEN 7 AND 9) / count(*) AS step_7_9, count_if(steps BETWEEN 10 AND 30) / count(*) AS step_10_30,
  count_if(steps BETWEEN 31 AND 60) / count(*) AS step_30_60, count_if(steps >= 61) / count(*) AS step_60
FROM m GROUP BY CAST(start_time AS DATE)
