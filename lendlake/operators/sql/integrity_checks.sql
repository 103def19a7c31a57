SELECT 'users_without_email' AS check_type,
       CAST(count(*) FILTER (WHERE email IS NULL OR trim(email) = '') AS BIGINT) AS problems FROM users
UNION ALL SELECT 'negative_stock', CAST(count(*) FILTER (WHERE stock < 0) AS BIGINT) FROM products
UNION ALL SELECT 'loans_without_due_date', CAST(count(*) FILTER (WHERE return_date IS NULL) AS BIGINT) FROM loans
