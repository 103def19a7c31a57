WITH RECURSIVE history AS (SELECT DISTINCT ON (id) * FROM loan_history ORDER BY id),
own AS (
  SELECT 'users' AS t, id FROM $validate_users WHERE NOT accepted
  UNION SELECT 'products', id FROM $validate_products WHERE NOT accepted
  UNION SELECT 'loans', id FROM $validate_loans WHERE NOT accepted
  UNION SELECT 'reservations', id FROM $validate_reservations WHERE NOT accepted
  UNION SELECT 'loan_history', id FROM $ingest_loan_history WHERE NOT accepted
  UNION SELECT 'loan_history', h.id FROM history h
    WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.id = h.user_id)
       OR NOT EXISTS (SELECT 1 FROM products p WHERE p.id = h.product_id)
       OR (h.changed_by IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = h.changed_by))
  UNION SELECT 'notifications', n.id FROM notifications n
    WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.id = n.user_id)
       OR (n.type IS NOT NULL AND n.type NOT IN ('info', 'warning', 'success', 'error'))),
refs AS (
  SELECT 'loans' AS t, id, 'users' AS pt, user_id AS pid FROM loans
  UNION ALL SELECT 'loans', id, 'users', approved_by FROM loans
  UNION ALL SELECT 'loans', id, 'products', product_id FROM loans
  UNION ALL SELECT 'reservations', id, 'users', user_id FROM reservations
  UNION ALL SELECT 'reservations', id, 'products', product_id FROM reservations
  UNION ALL SELECT 'loan_history', id, 'loans', loan_id FROM history
  UNION ALL SELECT 'loan_history', id, 'users', user_id FROM history
  UNION ALL SELECT 'loan_history', id, 'users', changed_by FROM history
  UNION ALL SELECT 'loan_history', id, 'products', product_id FROM history
  UNION ALL SELECT 'notifications', id, 'users', user_id FROM notifications),
-- A rejection spreads to all rows that refer to it until none are added.
gone AS (
  SELECT t, id FROM own
  UNION
  SELECT r.t, r.id FROM refs r JOIN gone g ON g.t = r.pt AND g.id = r.pid)
SELECT t AS table_name, id, CASE WHEN EXISTS (SELECT 1 FROM own o WHERE o.t = gone.t AND o.id = gone.id)
  THEN 'own' ELSE 'parent' END AS cause
FROM gone
