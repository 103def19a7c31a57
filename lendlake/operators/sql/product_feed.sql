SELECT p.id, p.name, p.description, p.category, p.stock, p.qr_code,
       (SELECT s.setting_value FROM settings s WHERE s.setting_key = 'image_base_url') || p.image_url AS image_url_full,
       CASE WHEN p.stock = 0 THEN 'out_of_stock' WHEN p.stock <= 3 THEN 'low_stock' ELSE 'available' END AS availability
FROM products p WHERE p.is_active
