-- Session count and per-bucket counts for every valid task (zero when the cohort is empty).
WITH m AS {{session_metrics}},
c AS (
  SELECT task_id, count(*) AS session_count,
    count_if(duration_s BETWEEN 1 AND 3) AS period_1s_3s, count_if(duration_s BETWEEN 4 AND 6) AS period_4s_6s,
    count_if(duration_s BETWEEN 7 AND 9) AS period_7s_9s, count_if(duration_s BETWEEN 10 AND 30) AS period_10s_30s,
    count_if(duration_s BETWEEN 31 AND 59) AS period_30s_60s, count_if(duration_s BETWEEN 60 AND 179) AS period_1m_3m,
    count_if(duration_s BETWEEN 180 AND 599) AS period_3m_10m, count_if(duration_s BETWEEN 600 AND 1799) AS period_10m_30m,
    count_if(duration_s >= 1800) AS period_30m,
    count_if(steps BETWEEN 1 AND 3) AS step_1_3, count_if(steps BETWEEN 4 AND 6) AS step_4_6,
    count_if(steps BETWEEN 7 AND 9) AS step_7_9, count_if(steps BETWEEN 10 AND 30) AS step_10_30,
    count_if(steps BETWEEN 31 AND 60) AS step_30_60, count_if(steps >= 61) AS step_60
  FROM m GROUP BY task_id
)
SELECT p.task_id, p.task_type, c.* EXCLUDE (task_id)
FROM {{task_params}} p LEFT JOIN c ON c.task_id = p.task_id
WHERE p.valid
