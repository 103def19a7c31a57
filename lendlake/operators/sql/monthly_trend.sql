WITH m AS (
  SELECT strftime(l.loan_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS total_loans,
         CAST(count(*) FILTER (WHERE l.status = 'active') AS BIGINT) AS active,
         CAST(count(*) FILTER (WHERE l.status = 'returned') AS BIGINT) AS returned,
         CAST(count(*) FILTER (WHERE l.status = 'overdue') AS BIGINT) AS overdue,
         CAST(count(*) FILTER (WHERE p.category = '$category') AS BIGINT) AS category_loans
  FROM loans l JOIN products p ON p.id = l.product_id
  WHERE CAST(l.loan_date AS DATE) >= CAST(DATE '$as_of_date' - INTERVAL 12 MONTH AS DATE)
    AND CAST(l.loan_date AS DATE) <= DATE '$as_of_date'
  GROUP BY 1),
n AS (SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS c FROM users WHERE role = 'student' GROUP BY 1),
j AS (SELECT m.*, CAST(coalesce(n.c, 0) AS BIGINT) AS new_students,
             lag(m.total_loans) OVER (ORDER BY m.month) AS prev_total
      FROM m LEFT JOIN n ON n.month = m.month)
SELECT *, CASE WHEN prev_total <> 0 THEN
   CAST(sign(total_loans - prev_total) * sign(prev_total) *
        ((abs(total_loans - prev_total) * 20000 + abs(prev_total)) // (2 * abs(prev_total))) AS DOUBLE) / 100 END AS growth_pct
FROM j
