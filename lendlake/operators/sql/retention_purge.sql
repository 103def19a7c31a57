SELECT 'audit_log' AS table_name,
       CAST(count(*) FILTER (WHERE NOT coalesce(created_at < TIMESTAMPTZ '$as_of+00' - INTERVAL 90 DAY, false)) AS BIGINT) AS kept,
       CAST(count(*) FILTER (WHERE coalesce(created_at < TIMESTAMPTZ '$as_of+00' - INTERVAL 90 DAY, false)) AS BIGINT) AS deleted
FROM audit_log
UNION ALL
SELECT 'loan_history',
       CAST(count(*) FILTER (WHERE NOT coalesce(changed_at < TIMESTAMPTZ '$as_of+00' - INTERVAL 365 DAY, false)) AS BIGINT),
       CAST(count(*) FILTER (WHERE coalesce(changed_at < TIMESTAMPTZ '$as_of+00' - INTERVAL 365 DAY, false)) AS BIGINT)
FROM loan_history
UNION ALL
SELECT 'notifications',
       CAST(count(*) FILTER (WHERE NOT coalesce(is_read AND created_at < TIMESTAMPTZ '$as_of+00' - INTERVAL 30 DAY, false)) AS BIGINT),
       CAST(count(*) FILTER (WHERE coalesce(is_read AND created_at < TIMESTAMPTZ '$as_of+00' - INTERVAL 30 DAY, false)) AS BIGINT)
FROM notifications
UNION ALL
SELECT 'reservations',
       CAST(count(*) FILTER (WHERE NOT coalesce(status = 'expired' AND created_at < TIMESTAMPTZ '$as_of+00' - INTERVAL 7 DAY, false)) AS BIGINT),
       CAST(count(*) FILTER (WHERE coalesce(status = 'expired' AND created_at < TIMESTAMPTZ '$as_of+00' - INTERVAL 7 DAY, false)) AS BIGINT)
FROM reservations
