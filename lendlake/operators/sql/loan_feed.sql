SELECT l.id, l.loan_date, l.return_date, l.status, u.full_name AS user_name, u.email AS user_email,
       p.name AS product_name, p.qr_code
FROM loans l JOIN users u ON u.id = l.user_id JOIN products p ON p.id = l.product_id
WHERE l.status = 'active'
