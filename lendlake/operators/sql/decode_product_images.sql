WITH d AS (
  SELECT id AS audit_id, new_data AS j,
    coalesce(json_valid(new_data), false) AND json_type(CASE WHEN json_valid(new_data) THEN new_data END) = 'OBJECT' AS obj
  FROM audit_log WHERE table_name = 'products' AND new_data IS NOT NULL),
v AS (
  SELECT *, obj
    AND coalesce(json_type(CASE WHEN obj THEN j END, '$$.id') IN ('BIGINT', 'UBIGINT'), false)
    AND coalesce(json_type(CASE WHEN obj THEN j END, '$$.stock') IN ('BIGINT', 'UBIGINT'), false)
    AND coalesce(json_type(CASE WHEN obj THEN j END, '$$.name') = 'VARCHAR', false)
    AND coalesce(json_type(CASE WHEN obj THEN j END, '$$.category') = 'VARCHAR', false)
    AND coalesce(json_type(CASE WHEN obj THEN j END, '$$.qr_code') = 'VARCHAR', false) AS valid
  FROM d)
SELECT audit_id, valid,
  CASE WHEN valid THEN CAST(json_extract(j, '$$.id') AS BIGINT) END AS id,
  CASE WHEN valid THEN json_extract_string(j, '$$.name') END AS name,
  CASE WHEN valid THEN coalesce(json_extract_string(j, '$$.description'), '') END AS description,
  CASE WHEN valid THEN json_extract_string(j, '$$.category') END AS category,
  CASE WHEN valid THEN CAST(json_extract(j, '$$.stock') AS INTEGER) END AS stock,
  CASE WHEN valid THEN json_extract_string(j, '$$.qr_code') END AS qr_code,
  CASE WHEN valid THEN json_extract_string(j, '$$.image_url') END AS image_url,
  CASE WHEN valid THEN coalesce(CASE
       WHEN json_type(j, '$$.is_active') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(j, '$$.is_active') = '1'
       WHEN json_type(j, '$$.is_active') = 'BOOLEAN' THEN json_extract_string(j, '$$.is_active') = 'true'
       ELSE false END, false) END AS is_active
FROM v
