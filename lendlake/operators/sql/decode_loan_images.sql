WITH d AS (
  SELECT id AS audit_id, new_data AS j,
    coalesce(json_valid(new_data), false) AND json_type(CASE WHEN json_valid(new_data) THEN new_data END) = 'OBJECT' AS obj
  FROM audit_log WHERE table_name = 'loans' AND new_data IS NOT NULL),
t AS (
  SELECT *,
    CASE WHEN obj AND json_type(j, '$$.loan_date') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(j, '$$.loan_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
         THEN try_strptime(regexp_replace(json_extract_string(j, '$$.loan_date'), 'Z$$', ''), '%Y-%m-%dT%H:%M:%S') END AS ld,
    CASE WHEN obj AND json_type(j, '$$.return_date') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(j, '$$.return_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
         THEN try_strptime(regexp_replace(json_extract_string(j, '$$.return_date'), 'Z$$', ''), '%Y-%m-%dT%H:%M:%S') END AS rd
  FROM d),
v AS (
  SELECT *, obj
    AND coalesce(json_type(CASE WHEN obj THEN j END, '$$.id') IN ('BIGINT', 'UBIGINT'), false)
    AND coalesce(json_type(CASE WHEN obj THEN j END, '$$.user_id') IN ('BIGINT', 'UBIGINT'), false)
    AND coalesce(json_type(CASE WHEN obj THEN j END, '$$.product_id') IN ('BIGINT', 'UBIGINT'), false)
    AND coalesce(json_type(CASE WHEN obj THEN j END, '$$.status') = 'VARCHAR', false)
    AND ld IS NOT NULL AND rd IS NOT NULL AS valid
  FROM t)
SELECT audit_id, valid,
  CASE WHEN valid THEN CAST(json_extract(j, '$$.id') AS BIGINT) END AS id,
  CASE WHEN valid THEN CAST(json_extract(j, '$$.user_id') AS BIGINT) END AS user_id,
  CASE WHEN valid THEN CAST(json_extract(j, '$$.product_id') AS BIGINT) END AS product_id,
  CASE WHEN valid THEN timezone('UTC', ld) END AS loan_date,
  CASE WHEN valid THEN timezone('UTC', rd) END AS return_date,
  CASE WHEN valid THEN json_extract_string(j, '$$.status') END AS status
FROM v
