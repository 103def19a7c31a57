WITH m AS (
  SELECT date_trunc('month', DATE '$as_of_date') AS m_start,
         date_trunc('month', DATE '$as_of_date') - INTERVAL 1 MONTH AS p_start),
c AS (
  SELECT l.product_id,
         count(*) FILTER (WHERE CAST(l.loan_date AS DATE) >= m.m_start
                          AND CAST(l.loan_date AS DATE) < m.m_start + INTERVAL 1 MONTH) AS this_m,
         count(*) FILTER (WHERE CAST(l.loan_date AS DATE) >= m.p_start
                          AND CAST(l.loan_date AS DATE) < m.m_start) AS prev_m
  FROM loans l, m GROUP BY l.product_id)
SELECT p.id, p.name, p.category, p.stock, CAST(c.this_m AS BIGINT) AS loans_this_month,
       CAST(c.prev_m AS BIGINT) AS loans_prev_month,
       CASE WHEN p.stock IS NOT NULL THEN CAST(sign(c.this_m) * sign(greatest(p.stock, 1)) *
         ((abs(c.this_m) * 20000 + abs(greatest(p.stock, 1))) // (2 * abs(greatest(p.stock, 1)))) AS DOUBLE) / 100 END
         AS usage_rate
FROM products p JOIN c ON c.product_id = p.id
WHERE p.is_active AND c.this_m > 0
ORDER BY loans_this_month DESC, p.id ASC LIMIT 10
