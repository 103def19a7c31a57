SELECT l.id, u.full_name, u.email, p.name AS product_name, l.loan_date, l.return_date,
       CAST(date_diff('day', CAST(l.return_date AS DATE), DATE '$as_of_date') AS INTEGER) AS days_late
FROM loans l JOIN users u ON u.id = l.user_id JOIN products p ON p.id = l.product_id
WHERE l.status = 'overdue'
