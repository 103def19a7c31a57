SELECT u.id, u.full_name, u.email, u.role, u.student_code,
       CAST(count(l.id) AS BIGINT) AS total_loans,
       CAST(count(l.id) FILTER (WHERE l.status = 'active') AS BIGINT) AS active_loans,
       CAST(count(l.id) FILTER (WHERE l.status = 'overdue') AS BIGINT) AS overdue_loans,
       max(l.loan_date) AS last_loan_date
FROM users u LEFT JOIN loans l ON l.user_id = u.id
WHERE u.role = 'student'
GROUP BY u.id, u.full_name, u.email, u.role, u.student_code
