SELECT 'Total Backups' AS metric, CAST(count(*) AS DOUBLE) AS value FROM backup_history
UNION ALL SELECT 'Total Space Used (MB)', CAST(round(sum(size_mb), 2) AS DOUBLE) FROM backup_history
UNION ALL SELECT 'Average Backup Size (MB)',
  CASE WHEN count(size_mb) > 0 THEN
    CAST((CAST(sum(size_mb) * 100 AS BIGINT) * 2 * 100 + count(size_mb) * 100) // (2 * count(size_mb) * 100) AS DOUBLE) / 100 END
FROM backup_history
