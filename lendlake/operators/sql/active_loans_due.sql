SELECT id, user_name, product_name, loan_date, return_date, days_left,
       CASE WHEN days_left < 0 THEN 'expired' WHEN days_left <= 2 THEN 'due_soon' ELSE 'ok' END AS due_state
FROM (
  SELECT l.id, u.full_name AS user_name, p.name AS product_name, l.loan_date, l.return_date,
         CAST(date_diff('day', DATE '$as_of_date', CAST(l.return_date AS DATE)) AS INTEGER) AS days_left
  FROM loans l JOIN users u ON u.id = l.user_id JOIN products p ON p.id = l.product_id
  WHERE l.status = 'active')
