SELECT l.id, l.loan_date, l.return_date, l.actual_return_date, l.status, p.name AS product_name, p.category,
       a.full_name AS approved_by_name
FROM loans l JOIN products p ON p.id = l.product_id LEFT JOIN users a ON a.id = l.approved_by
WHERE l.user_id = $user_id
