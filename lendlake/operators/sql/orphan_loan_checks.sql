SELECT 'loans_without_user' AS problem,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.id = l.user_id)) AS BIGINT) AS count
FROM loans l
UNION ALL
SELECT 'loans_without_product',
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.id = l.product_id)) AS BIGINT)
FROM loans l
