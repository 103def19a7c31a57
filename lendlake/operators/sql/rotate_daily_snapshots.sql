SELECT id, backup_name, created_at FROM backup_history
WHERE backup_name ILIKE 'AUTO_DAILY_%'
  AND created_at < TIMESTAMPTZ '$rotate_as_of+00' - INTERVAL 7 DAY
  AND NOT EXISTS (SELECT 1 FROM backup_history b WHERE b.backup_name ILIKE 'AUTO_DAILY_%'
                  AND CAST(b.created_at AS DATE) = CAST(TIMESTAMPTZ '$rotate_as_of+00' AS DATE))
