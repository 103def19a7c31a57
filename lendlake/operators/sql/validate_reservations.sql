WITH r AS (
  SELECT v.id, list_filter([
    CASE WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.id = v.user_id) THEN 'unknown_user' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.id = v.product_id) THEN 'unknown_product' END,
    CASE WHEN v.pickup_date < v.reservation_date THEN 'pickup_before_reservation' END,
    CASE WHEN v.status IS NULL OR v.status NOT IN ('pending', 'confirmed', 'cancelled', 'expired') THEN 'bad_status' END],
    lambda x: x IS NOT NULL) AS reasons
  FROM reservations v)
SELECT id, len(reasons) = 0 AS accepted, reasons FROM r
