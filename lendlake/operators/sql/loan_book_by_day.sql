WITH counted AS (
  SELECT p.category, CAST(l.loan_date AS DATE) AS lent_on, CAST(l.actual_return_date AS DATE) AS ended_on,
         CAST(l.return_date AS DATE) AS due_on
  FROM loans l JOIN products p ON p.id = l.product_id
  WHERE (l.actual_return_date IS NOT NULL OR l.status IN ('active', 'overdue'))
    AND (l.actual_return_date IS NULL OR l.actual_return_date >= l.loan_date)),
days AS (SELECT CAST(unnest(generate_series(min(lent_on), max(lent_on), INTERVAL 1 DAY)) AS DATE) AS day FROM counted)
SELECT d.day, k.category,
  count(*) FILTER (WHERE c.lent_on = d.day) AS lent,
  count(*) FILTER (WHERE c.ended_on = d.day) AS returned,
  count(*) FILTER (WHERE c.lent_on <= d.day AND (c.ended_on IS NULL OR c.ended_on > d.day)) AS out_at_close,
  count(*) FILTER (WHERE c.lent_on <= d.day AND (c.ended_on IS NULL OR c.ended_on > d.day) AND c.due_on <= d.day)
    AS overdue_at_close
FROM days d CROSS JOIN (SELECT DISTINCT category FROM counted) k JOIN counted c ON c.category = k.category
GROUP BY d.day, k.category
