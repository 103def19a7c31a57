WITH a AS (
  SELECT *, json_valid(old_data) AND json_valid(new_data) AS ok FROM audit_log
  WHERE table_name = 'users' AND upper(action) = 'UPDATE'),
b AS (SELECT * FROM a WHERE ok AND json_type(CASE WHEN ok THEN old_data END) = 'OBJECT'
                                AND json_type(CASE WHEN ok THEN new_data END) = 'OBJECT')
SELECT id AS audit_id, record_id, 'UPDATE' AS action,
  CAST(json_object('email', json_extract(old_data, '$$.email'), 'role', json_extract(old_data, '$$.role'),
    'is_locked', CASE WHEN json_type(old_data, '$$.is_locked') IS NULL THEN NULL
                      WHEN json_extract_string(old_data, '$$.is_locked') IN ('1', 'true')
                           AND json_type(old_data, '$$.is_locked') IN ('BIGINT', 'UBIGINT', 'BOOLEAN') THEN 1 ELSE 0 END) AS VARCHAR) AS old_data,
  CAST(json_object('email', json_extract(new_data, '$$.email'), 'role', json_extract(new_data, '$$.role'),
    'is_locked', CASE WHEN json_type(new_data, '$$.is_locked') IS NULL THEN NULL
                      WHEN json_extract_string(new_data, '$$.is_locked') IN ('1', 'true')
                           AND json_type(new_data, '$$.is_locked') IN ('BIGINT', 'UBIGINT', 'BOOLEAN') THEN 1 ELSE 0 END) AS VARCHAR) AS new_data,
  created_at AS changed_at
FROM b
