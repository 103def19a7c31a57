SELECT id, backup_name, file_path, size_mb, created_at, status,
  CASE WHEN created_at >= TIMESTAMPTZ '$as_of+00' - INTERVAL 1 DAY THEN 'RECIENTE'
       WHEN created_at >= TIMESTAMPTZ '$as_of+00' - INTERVAL 7 DAY THEN 'RECIENTE (7 días)'
       ELSE 'ANTIGUO' END AS age_category
FROM backup_history
