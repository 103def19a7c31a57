WITH a AS (
  SELECT *, json_valid(old_data) AND json_valid(new_data) AS ok FROM audit_log
  WHERE table_name = 'products' AND upper(action) = 'UPDATE'),
b AS (SELECT * FROM a WHERE ok AND json_type(CASE WHEN ok THEN old_data END) = 'OBJECT'
                                AND json_type(CASE WHEN ok THEN new_data END) = 'OBJECT')
SELECT id AS audit_id, record_id, 'UPDATE' AS action,
  CAST(json_object('name', json_extract(old_data, '$$.name'), 'stock', json_extract(old_data, '$$.stock'),
    'is_active', CASE WHEN json_type(old_data, '$$.is_active') IS NULL THEN NULL
                      WHEN json_extract_string(old_data, '$$.is_active') IN ('1', 'true')
                           AND json_type(old_data, '$$.is_active') IN ('BIGINT', 'UBIGINT', 'BOOLEAN') THEN 1 ELSE 0 END) AS VARCHAR) AS old_data,
  CAST(json_object('name', json_extract(new_data, '$$.name'), 'stock', json_extract(new_data, '$$.stock'),
    'is_active', CASE WHEN json_type(new_data, '$$.is_active') IS NULL THEN NULL
                      WHEN json_extract_string(new_data, '$$.is_active') IN ('1', 'true')
                           AND json_type(new_data, '$$.is_active') IN ('BIGINT', 'UBIGINT', 'BOOLEAN') THEN 1 ELSE 0 END) AS VARCHAR) AS new_data,
  created_at AS changed_at
FROM b
