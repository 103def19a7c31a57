SELECT DATE '$as_of_date' AS stat_date,
  (SELECT CAST(count(*) AS BIGINT) FROM users WHERE role = 'student') AS total_users,
  (SELECT CAST(count(*) AS BIGINT) FROM products WHERE is_active) AS total_products,
  (SELECT CAST(count(*) AS BIGINT) FROM loans WHERE status = 'active') AS active_loans,
  (SELECT CAST(count(*) AS BIGINT) FROM loans WHERE status = 'overdue') AS overdue_loans,
  (SELECT CAST(count(*) AS BIGINT) FROM products p, settings s
    WHERE s.setting_key = 'low_stock_threshold' AND s.setting_type = 'integer'
      AND regexp_full_match(trim(s.setting_value), '[+-]?[0-9]{1,18}')
      AND p.is_active AND p.stock <= CAST(trim(s.setting_value) AS BIGINT)) AS low_stock_items
