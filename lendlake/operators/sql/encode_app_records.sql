SELECT 'product' AS kind, id,
  CAST(json_object('id', id, 'name', name, 'description', description, 'category', category, 'stock', stock,
              'qr_code', qr_code, 'image_url', image_url, 'is_active', CASE WHEN is_active THEN 1 ELSE 0 END) AS VARCHAR) AS json
FROM products
UNION ALL
SELECT 'user', id,
  CAST(json_object('id', id, 'full_name', full_name, 'email', email, 'role', role, 'student_code', student_code) AS VARCHAR)
FROM users
UNION ALL
SELECT 'loan', id,
  CAST(json_object('id', id, 'user_id', user_id, 'product_id', product_id,
              'loan_date', strftime(loan_date, '%Y-%m-%dT%H:%M:%S'),
              'return_date', strftime(return_date, '%Y-%m-%dT%H:%M:%S'), 'status', status) AS VARCHAR)
FROM loans
