SELECT p.id, p.name, p.category, p.stock,
       CAST((SELECT count(*) FROM loans l WHERE l.product_id = p.id) AS BIGINT) AS loan_count
FROM products p WHERE p.is_active
ORDER BY loan_count DESC, p.id ASC LIMIT 10
