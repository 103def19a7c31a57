SELECT id, name, stock, qr_code FROM products WHERE is_active AND stock > 0
