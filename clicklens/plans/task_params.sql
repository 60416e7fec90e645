-- Every task's JSON parameters decoded and validated into typed filter columns.
WITH t AS (
  SELECT task_id, task_type, task_param,
         CASE WHEN coalesce(json_valid(task_param), false) THEN json_type(task_param) = 'OBJECT' ELSE false END AS is_obj
  FROM task
), f AS (
  SELECT task_id, task_type, is_obj,
    CASE WHEN is_obj THEN json_type(task_param, '$.ages') END AS ages_type,
    CASE WHEN is_obj AND json_type(task_param, '$.ages') = 'ARRAY' THEN json_array_length(task_param, '$.ages') END AS ages_len,
    CASE WHEN is_obj AND json_type(task_param, '$.ages') = 'ARRAY'
              AND json_type(task_param, '$.ages[0]') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(task_param, '$.ages[0]') AS INT) END AS age0,
    CASE WHEN is_obj AND json_type(task_param, '$.ages') = 'ARRAY'
              AND json_type(task_param, '$.ages[1]') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(task_param, '$.ages[1]') AS INT) END AS age1,
    CASE WHEN is_obj AND json_type(task_param, '$.genders') = 'ARRAY' THEN CAST(json_extract(task_param, '$.genders') AS VARCHAR[]) END AS genders,
    CASE WHEN is_obj AND json_type(task_param, '$.professionals') = 'ARRAY' THEN CAST(json_extract(task_param, '$.professionals') AS VARCHAR[]) END AS professionals,
    CASE WHEN is_obj AND json_type(task_param, '$.cities') = 'ARRAY' THEN CAST(json_extract(task_param, '$.cities') AS VARCHAR[]) END AS cities,
    CASE WHEN is_obj THEN json_extract_string(task_param, '$.start_time') END AS start_text,
    CASE WHEN is_obj THEN json_extract_string(task_param, '$.end_time') END AS end_text,
    CASE WHEN is_obj AND json_type(task_param, '$.page_flow') = 'ARRAY' THEN CAST(json_extract(task_param, '$.page_flow') AS BIGINT[]) END AS page_flow
  FROM t
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(start_text, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
         THEN try_strptime(start_text, '%Y-%m-%d %H:%M:%S') END AS start_ts,
    CASE WHEN regexp_full_match(end_text, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
         THEN try_strptime(end_text, '%Y-%m-%d %H:%M:%S') END AS end_ts,
    ages_type IS NOT NULL AND ages_type <> 'NULL' AS has_ages
  FROM f
), v AS (
  SELECT *,
    coalesce(is_obj
      AND (NOT has_ages OR (ages_len = 2 AND age0 IS NOT NULL AND age1 IS NOT NULL))
      AND (start_text IS NULL OR start_ts IS NOT NULL)
      AND (end_text IS NULL OR end_ts IS NOT NULL)
      AND (task_type <> 'page' OR coalesce(len(page_flow) >= 2, false)), false) AS valid
  FROM p
)
SELECT task_id, task_type, valid,
  CASE WHEN valid AND has_ages THEN age0 END AS age_lo,
  CASE WHEN valid AND has_ages THEN age1 END AS age_hi,
  CASE WHEN valid AND len(genders) > 0 THEN genders END AS genders,
  CASE WHEN valid AND len(professionals) > 0 THEN professionals END AS professionals,
  CASE WHEN valid AND len(cities) > 0 THEN cities END AS cities,
  CASE WHEN valid THEN start_ts END AS start_time,
  CASE WHEN valid THEN end_ts END AS end_time,
  CASE WHEN valid THEN page_flow END AS page_flow
FROM v
