SELECT l.id, l.loan_date, l.return_date, l.actual_return_date, l.status,
       u.full_name AS user_name, u.email AS user_email, u.student_code,
       p.name AS product_name, p.category, p.qr_code, a.full_name AS approved_by_name,
       CAST(date_diff('day', CAST(l.loan_date AS DATE), CAST(l.return_date AS DATE)) AS INTEGER) AS loan_duration,
       CASE WHEN l.status = 'active' AND l.return_date < TIMESTAMPTZ '$as_of+00' THEN 'overdue' ELSE l.status END AS real_status
FROM loans l JOIN users u ON u.id = l.user_id JOIN products p ON p.id = l.product_id
LEFT JOIN users a ON a.id = l.approved_by
