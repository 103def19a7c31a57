SELECT id, name, description, category, stock, qr_code, image_url,
       CASE WHEN stock = 0 THEN 'out_of_stock' WHEN stock <= 3 THEN 'low_stock' ELSE 'available' END AS stock_status
FROM products WHERE is_active
