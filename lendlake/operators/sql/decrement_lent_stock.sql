SELECT p.id, CAST(CASE WHEN EXISTS (SELECT 1 FROM loans l WHERE l.product_id = p.id AND l.status = 'active')
                       THEN p.stock - 1 ELSE p.stock END AS INTEGER) AS stock
FROM products p
