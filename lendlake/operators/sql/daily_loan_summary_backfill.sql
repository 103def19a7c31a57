SELECT CAST(l.loan_date AS DATE) AS summary_date, p.category, CAST(count(*) AS BIGINT) AS loan_count,
       CAST(count(DISTINCT l.user_id) AS BIGINT) AS unique_users
FROM loans l JOIN products p ON p.id = l.product_id
WHERE CAST(l.loan_date AS DATE) BETWEEN DATE '$backfill_lo' AND DATE '$backfill_hi'
GROUP BY 1, 2
