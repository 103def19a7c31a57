SELECT p.category, CAST(count(*) AS BIGINT) AS total_loans,
       avg(date_diff('day', CAST(l.loan_date AS DATE), CAST(l.actual_return_date AS DATE))) AS avg_days_held,
       avg(date_diff('day', CAST(l.return_date AS DATE), CAST(l.actual_return_date AS DATE))) AS avg_days_late,
       CAST(count(*) FILTER (WHERE l.actual_return_date > l.return_date) AS BIGINT) AS late_loans,
       CAST((count(*) FILTER (WHERE l.actual_return_date > l.return_date) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100
         AS late_pct
FROM loans l JOIN products p ON p.id = l.product_id
WHERE l.status = 'returned' AND l.actual_return_date IS NOT NULL
GROUP BY p.category
