SELECT CAST($snapshot_id AS BIGINT) AS backup_id, t.table_name, CAST(t.n AS BIGINT) AS record_count FROM (
  SELECT 'users' AS table_name, count(*) AS n FROM users
  UNION ALL SELECT 'products', count(*) FROM products
  UNION ALL SELECT 'loans', count(*) FROM loans
  UNION ALL SELECT 'loan_history', count(*) FROM loan_history
  UNION ALL SELECT 'reservations', count(*) FROM reservations
  UNION ALL SELECT 'notifications', count(*) FROM notifications
  UNION ALL SELECT 'audit_log', count(*) FROM audit_log
  UNION ALL SELECT 'incremental_backup', count(*) FROM incremental_backup
  UNION ALL SELECT 'settings', count(*) FROM settings
  UNION ALL SELECT 'backup_history', count(*) FROM backup_history) t
