WITH snap AS (
  SELECT max(created_at) AS t FROM backup_history
  WHERE status = 'success' AND created_at < TIMESTAMPTZ '$restore_before+00'),
later AS (
  SELECT i.*, row_number() OVER (PARTITION BY table_name, record_id ORDER BY changed_at, id) AS place
  FROM incremental_backup i, snap
  WHERE i.changed_at > snap.t AND table_name IN ('products', 'users') AND action IN ('INSERT', 'UPDATE', 'DELETE')),
first AS (SELECT * FROM later WHERE place = 1),
now AS (
  SELECT 'products' AS table_name, id AS record_id,
    to_json({'name': name, 'stock': stock, 'is_active': CAST(is_active AS INT)}) AS fields FROM products
  UNION ALL
  SELECT 'users', id, to_json({'email': email, 'role': role, 'is_locked': CAST(is_locked AS INT)}) FROM users)
SELECT table_name, record_id, 'feed' AS source, old_data AS fields FROM first WHERE action <> 'INSERT'
UNION ALL
SELECT n.table_name, n.record_id, 'current', CAST(n.fields AS VARCHAR) FROM now n, snap
WHERE snap.t IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM first f WHERE f.table_name = n.table_name AND f.record_id = n.record_id)
