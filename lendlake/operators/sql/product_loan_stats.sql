SELECT p.id, p.name, p.category, p.stock, p.qr_code,
       CAST(count(l.id) AS BIGINT) AS total_loans,
       CAST(count(l.id) FILTER (WHERE l.status = 'active') AS BIGINT) AS active_loans,
       CAST(count(l.id) FILTER (WHERE l.status = 'overdue') AS BIGINT) AS overdue_loans,
       max(l.loan_date) AS last_loan_date
FROM products p LEFT JOIN loans l ON l.product_id = p.id
GROUP BY p.id, p.name, p.category, p.stock, p.qr_code
