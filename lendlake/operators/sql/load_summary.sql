SELECT 'users' AS metric, CAST(count(*) AS BIGINT) AS value FROM users
UNION ALL SELECT 'products', CAST(count(*) AS BIGINT) FROM products
UNION ALL SELECT 'loans', CAST(count(*) AS BIGINT) FROM loans
UNION ALL SELECT 'active_loans', CAST(count(*) AS BIGINT) FROM loans WHERE status = 'active'
UNION ALL SELECT 'overdue_loans', CAST(count(*) AS BIGINT) FROM loans WHERE status = 'overdue'
