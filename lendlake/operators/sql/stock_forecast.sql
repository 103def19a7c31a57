WITH w AS (
  SELECT l.product_id, strftime(l.loan_date, '%Y-%m') AS month, count(*) AS n
  FROM loans l
  WHERE CAST(l.loan_date AS DATE) >= CAST(DATE '$as_of_date' - INTERVAL 6 MONTH AS DATE)
    AND CAST(l.loan_date AS DATE) <= DATE '$as_of_date'
  GROUP BY 1, 2),
s AS (
  SELECT product_id, avg(n) AS avg_monthly, CAST(max(n) AS BIGINT) AS max_monthly, stddev_pop(n) AS std_monthly,
         CAST(count(*) AS BIGINT) AS months_with_data, sum(n) AS total
  FROM w GROUP BY product_id HAVING count(*) >= 3)
SELECT p.id, p.name, p.category, p.stock, s.avg_monthly, s.max_monthly, s.std_monthly, s.months_with_data,
       CAST((s.total * 11 * 2 + s.months_with_data * 10) // (2 * s.months_with_data * 10) AS BIGINT) AS forecast,
       CAST(coalesce(greatest(s.max_monthly - p.stock, 0), 0) AS BIGINT) AS shortfall,
       CASE WHEN p.stock = 0 THEN 'critical' WHEN s.max_monthly > 2 * p.stock THEN 'high'
            WHEN s.max_monthly > p.stock THEN 'medium' ELSE 'low' END AS risk
FROM products p JOIN s ON s.product_id = p.id
