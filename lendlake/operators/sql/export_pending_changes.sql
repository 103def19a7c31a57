SELECT id,
  CASE action
    WHEN 'DELETE' THEN 'DELETE FROM ' || table_name || ' WHERE id = ' || CAST(record_id AS VARCHAR) || '; -- ' || strftime(changed_at, '%Y-%m-%d %H:%M:%S')
    WHEN 'INSERT' THEN 'INSERT INTO ' || table_name || ' (id, ...) VALUES (' || CAST(record_id AS VARCHAR) || ', ...); -- ' || strftime(changed_at, '%Y-%m-%d %H:%M:%S')
    WHEN 'UPDATE' THEN 'UPDATE ' || table_name || ' SET ... WHERE id = ' || CAST(record_id AS VARCHAR) || '; -- ' || strftime(changed_at, '%Y-%m-%d %H:%M:%S')
  END AS line
FROM incremental_backup WHERE backed_up = false
