SELECT 'students' AS metric, CAST(count(*) AS BIGINT) AS value FROM users WHERE role = 'student'
UNION ALL SELECT 'active_products', CAST(count(*) AS BIGINT) FROM products WHERE is_active
UNION ALL SELECT 'active_loans', CAST(count(*) AS BIGINT) FROM loans WHERE status = 'active'
UNION ALL SELECT 'overdue_loans', CAST(count(*) AS BIGINT) FROM loans WHERE status = 'overdue'
UNION ALL SELECT 'total_active_stock', CAST(sum(stock) AS BIGINT) FROM products WHERE is_active
