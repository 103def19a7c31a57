WITH d AS (
  SELECT id AS audit_id, new_data AS j,
    coalesce(json_valid(new_data), false) AND json_type(CASE WHEN json_valid(new_data) THEN new_data END) = 'OBJECT' AS obj
  FROM audit_log WHERE table_name = 'users' AND new_data IS NOT NULL),
v AS (
  SELECT *, obj
    AND coalesce(json_type(CASE WHEN obj THEN j END, '$$.id') IN ('BIGINT', 'UBIGINT'), false)
    AND coalesce(json_type(CASE WHEN obj THEN j END, '$$.full_name') = 'VARCHAR', false)
    AND coalesce(json_type(CASE WHEN obj THEN j END, '$$.email') = 'VARCHAR', false)
    AND coalesce(json_type(CASE WHEN obj THEN j END, '$$.role') = 'VARCHAR', false)
    AND coalesce(json_type(CASE WHEN obj THEN j END, '$$.student_code') IN ('VARCHAR', 'NULL'), true) AS valid
  FROM d)
SELECT audit_id, valid,
  CASE WHEN valid THEN CAST(json_extract(j, '$$.id') AS BIGINT) END AS id,
  CASE WHEN valid THEN json_extract_string(j, '$$.full_name') END AS full_name,
  CASE WHEN valid THEN json_extract_string(j, '$$.email') END AS email,
  CASE WHEN valid THEN json_extract_string(j, '$$.role') END AS role,
  CASE WHEN valid THEN json_extract_string(j, '$$.student_code') END AS student_code
FROM v
