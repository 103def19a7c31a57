SELECT p.*, s.setting_value AS threshold
FROM products p, settings s
WHERE s.setting_key = 'low_stock_threshold' AND s.setting_type = 'integer'
  AND regexp_full_match(trim(s.setting_value), '[+-]?[0-9]{1,18}')
  AND p.is_active AND p.stock <= CAST(trim(s.setting_value) AS BIGINT)
