SELECT p.category, CAST(count(*) AS BIGINT) AS loan_count, CAST(count(DISTINCT l.user_id) AS BIGINT) AS unique_users
FROM loans l JOIN products p ON p.id = l.product_id
GROUP BY p.category ORDER BY loan_count DESC, p.category ASC LIMIT 5
