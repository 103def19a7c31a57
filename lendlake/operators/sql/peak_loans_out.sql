WITH counted AS (
  SELECT id, product_id, loan_date AS a, actual_return_date AS b FROM loans
  WHERE (actual_return_date IS NOT NULL OR status IN ('active', 'overdue'))
    AND (actual_return_date IS NULL OR actual_return_date > loan_date)),
-- The number out is highest at the start of some loan: count the loans that cover each start.
starts AS (SELECT DISTINCT product_id, a FROM counted),
levels AS (
  SELECT s.product_id, s.a, count(*) AS n FROM starts s
  JOIN counted c ON c.product_id = s.product_id AND c.a <= s.a AND (c.b IS NULL OR c.b > s.a)
  GROUP BY ALL),
peaks AS (SELECT product_id, max(n) AS n FROM levels GROUP BY product_id)
SELECT p.id AS product_id, coalesce(k.n, 0) AS peak_out,
  (SELECT min(l.a) FROM levels l WHERE l.product_id = p.id AND l.n = k.n) AS peak_at,
  (SELECT count(*) FROM counted c WHERE c.product_id = p.id AND c.b IS NULL) AS out_now
FROM products p LEFT JOIN peaks k ON k.product_id = p.id
