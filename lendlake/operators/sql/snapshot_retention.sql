SELECT 'backup_history' AS source, id FROM backup_history
WHERE created_at < TIMESTAMPTZ '$as_of+00' - INTERVAL $snapshot_days DAY
UNION ALL
SELECT 'incremental_backup', id FROM incremental_backup
WHERE backed_up AND changed_at < TIMESTAMPTZ '$as_of+00' - INTERVAL $snapshot_days DAY
