SELECT strftime(loan_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS total_loans,
       CAST(count(*) FILTER (WHERE status = 'returned') AS BIGINT) AS returned,
       CAST(count(*) FILTER (WHERE status = 'overdue') AS BIGINT) AS overdue
FROM loans WHERE loan_date IS NOT NULL GROUP BY 1 ORDER BY month DESC LIMIT 6
