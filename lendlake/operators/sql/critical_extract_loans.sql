SELECT l.id, l.user_id, l.product_id, l.loan_date, l.return_date, l.status, l.actual_return_date, l.approved_by,
       u.email, p.name AS product_name
FROM loans l JOIN users u ON u.id = l.user_id JOIN products p ON p.id = l.product_id
WHERE l.status = 'active'
