WITH d AS (SELECT CAST(DATE '$as_of_date' AS TIMESTAMPTZ) AS d0),
x AS (
  SELECT
    (SELECT count(*) FROM loans WHERE status = 'active') AS active,
    (SELECT count(*) FROM products WHERE is_active AND stock > 0) AS in_stock,
    (SELECT count(*) FROM loans WHERE status = 'returned' AND actual_return_date <= return_date) AS on_time,
    (SELECT count(*) FROM loans WHERE status = 'returned') AS returned,
    (SELECT count(*) FROM products, d WHERE (is_active AND last_movement_date < d.d0 - INTERVAL 30 DAY)
                                      OR last_movement_date IS NULL) AS idle,
    (SELECT count(DISTINCT user_id) FROM loans, d WHERE loan_date >= d.d0 - INTERVAL 30 DAY
                                                  AND loan_date < d.d0 + INTERVAL 1 DAY) AS borrowers,
    (SELECT sum(stock) FROM products WHERE is_active) AS active_stock,
    (SELECT sum(stock) FROM products) AS all_stock)
SELECT 'utilization' AS metric,
       CASE WHEN in_stock <> 0 THEN printf('%.2f%%', CAST(sign(active) * ((abs(active) * 20000 + in_stock) // (2 * in_stock)) AS DOUBLE) / 100) END AS value FROM x
UNION ALL SELECT 'on_time_return_rate',
       CASE WHEN returned <> 0 THEN printf('%.2f%%', CAST(((on_time * 20000 + returned) // (2 * returned)) AS DOUBLE) / 100) END FROM x
UNION ALL SELECT 'idle_products_30d', CAST(idle AS VARCHAR) FROM x
UNION ALL SELECT 'active_borrowers_30d', CAST(borrowers AS VARCHAR) FROM x
UNION ALL SELECT 'active_stock_share',
       CASE WHEN all_stock <> 0 THEN printf('%.2f%%', CAST(sign(active_stock) * sign(all_stock) * ((abs(active_stock) * 20000 + abs(all_stock)) // (2 * abs(all_stock))) AS DOUBLE) / 100) END FROM x
