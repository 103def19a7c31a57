WITH RECURSIVE
lim AS (
  SELECT max(CAST(trim(setting_value) AS BIGINT)) AS l FROM settings
  WHERE setting_key = 'max_loans_per_user' AND setting_type = 'integer'
    AND regexp_full_match(trim(setting_value), '[+-]?[0-9]{1,18}')),
mx AS (SELECT coalesce(max(id), 0) AS m FROM loans),
req AS (
  SELECT d.*, row_number() OVER (ORDER BY d.ts, d.request_id) AS rn,
         d.user_id IN (SELECT id FROM users) AS u_ok,
         d.product_id IN (SELECT id FROM products) AS p_ok
  FROM (SELECT DISTINCT ON (request_id) * FROM desk_requests WHERE kind IS NOT NULL ORDER BY request_id) d),
refs AS (SELECT id, coalesce(status, '') AS status, user_id, product_id FROM loans
         WHERE id IN (SELECT loan_id FROM req WHERE loan_id IS NOT NULL)),
st0 AS (
  SELECT
    (SELECT map(list(id), list(coalesce(stock, 0))) FROM products) AS stock,
    (SELECT map(list(user_id), list(n)) FROM (
       SELECT user_id, count(*) AS n FROM loans WHERE status = 'active' AND user_id IS NOT NULL GROUP BY user_id)) AS cnt,
    (SELECT map(list(id), list(status)) FROM refs) AS lstat,
    (SELECT map(list(id), list(user_id)) FROM refs) AS luser,
    (SELECT map(list(id), list(product_id)) FROM refs) AS lprod),
walk AS (
  SELECT CAST(0 AS BIGINT) AS rn, coalesce(stock, MAP {}) AS stock, coalesce(cnt, MAP {}) AS cnt,
         coalesce(lstat, MAP {}) AS lstat, coalesce(luser, MAP {}) AS luser, coalesce(lprod, MAP {}) AS lprod,
         CAST(0 AS BIGINT) AS k, CAST(NULL AS BIGINT) AS request_id, CAST(NULL AS VARCHAR) AS kind,
         CAST(NULL AS VARCHAR) AS decision, CAST(NULL AS BIGINT) AS loan_id, CAST(NULL AS BIGINT) AS stock_after,
         CAST(NULL AS BIGINT) AS loan_product, CAST(NULL AS TIMESTAMPTZ) AS due_date
  FROM st0
  UNION ALL
  SELECT x.rn, x.stock2, x.cnt2, x.lstat2, x.luser2, x.lprod2, x.k2, x.request_id, x.kind, x.decision, x.loan_id2,
         CASE WHEN x.sp IS NOT NULL AND map_contains(x.stock2, x.sp) THEN map_extract_value(x.stock2, x.sp) END,
         x.lp, x.due
  FROM (
    SELECT y.*,
      CASE WHEN y.decision = 'accepted' AND y.kind = 'borrow' THEN map_concat(y.stock, map([y.product_id], [y.s - 1]))
           WHEN y.decision = 'accepted' AND y.kind = 'return' AND y.lp IS NOT NULL AND map_contains(y.stock, y.lp)
             THEN map_concat(y.stock, map([y.lp], [map_extract_value(y.stock, y.lp) + 1]))
           WHEN y.decision = 'applied' THEN map_concat(y.stock, map([y.product_id], [y.s + y.quantity]))
           ELSE y.stock END AS stock2,
      CASE WHEN y.decision = 'accepted' AND y.kind = 'borrow' THEN map_concat(y.cnt, map([y.user_id], [y.c + 1]))
           WHEN y.decision = 'accepted' AND y.kind = 'return' AND y.lu IS NOT NULL
             THEN map_concat(y.cnt, map([y.lu], [coalesce(map_extract_value(y.cnt, y.lu), 0) - 1]))
           ELSE y.cnt END AS cnt2,
      CASE WHEN y.decision = 'accepted' AND y.kind = 'borrow' THEN map_concat(y.lstat, map([y.m + y.k + 1], ['active']))
           WHEN y.decision = 'accepted' AND y.kind = 'return' THEN map_concat(y.lstat, map([y.loan_id], ['returned']))
           ELSE y.lstat END AS lstat2,
      CASE WHEN y.decision = 'accepted' AND y.kind = 'borrow' THEN map_concat(y.luser, map([y.m + y.k + 1], [y.user_id]))
           ELSE y.luser END AS luser2,
      CASE WHEN y.decision = 'accepted' AND y.kind = 'borrow' THEN map_concat(y.lprod, map([y.m + y.k + 1], [y.product_id]))
           ELSE y.lprod END AS lprod2,
      CASE WHEN y.decision = 'accepted' AND y.kind = 'borrow' THEN y.k + 1 ELSE y.k END AS k2,
      CASE WHEN y.decision = 'accepted' AND y.kind = 'borrow' THEN y.m + y.k + 1 ELSE y.loan_id END AS loan_id2,
      CASE WHEN y.kind IN ('borrow', 'adjust') AND y.p_ok THEN y.product_id
           WHEN y.kind = 'return' AND y.decision <> 'unknown' THEN y.lp END AS sp,
      CASE WHEN y.decision = 'accepted' AND y.kind = 'borrow' THEN y.ts + to_days(y.days) END AS due
    FROM (
      SELECT w.stock, w.cnt, w.lstat, w.luser, w.lprod, w.k, r.rn, r.request_id, r.kind, r.user_id, r.product_id,
             r.loan_id, r.quantity, r.days, r.ts, r.p_ok, mx.m,
             map_extract_value(w.stock, r.product_id) AS s,
             coalesce(map_extract_value(w.cnt, r.user_id), 0) AS c,
             CASE WHEN r.loan_id IS NOT NULL AND map_contains(w.lstat, r.loan_id) THEN map_extract_value(w.lprod, r.loan_id) END AS lp,
             CASE WHEN r.loan_id IS NOT NULL AND map_contains(w.lstat, r.loan_id) THEN map_extract_value(w.luser, r.loan_id) END AS lu,
             CASE
               WHEN r.kind = 'borrow' THEN
                 CASE WHEN NOT coalesce(r.u_ok AND r.p_ok, false) THEN 'unknown'
                      WHEN map_extract_value(w.stock, r.product_id) <= 0 THEN 'no_stock'
                      WHEN lim.l IS NOT NULL AND coalesce(map_extract_value(w.cnt, r.user_id), 0) >= lim.l THEN 'limit'
                      ELSE 'accepted' END
               WHEN r.kind = 'return' THEN
                 CASE WHEN r.loan_id IS NULL OR NOT map_contains(w.lstat, r.loan_id) THEN 'unknown'
                      WHEN map_extract_value(w.lstat, r.loan_id) <> 'active' THEN 'not_active'
                      ELSE 'accepted' END
               WHEN r.kind = 'adjust' THEN
                 CASE WHEN NOT coalesce(r.p_ok, false) OR r.quantity IS NULL THEN 'unknown'
                      WHEN map_extract_value(w.stock, r.product_id) + r.quantity < 0 THEN 'rejected'
                      ELSE 'applied' END
               ELSE 'unknown' END AS decision
      FROM walk w JOIN req r ON r.rn = w.rn + 1, lim, mx) y) x)
SELECT request_id, kind, decision, loan_id, CAST(stock_after AS INTEGER) AS stock_after FROM walk WHERE rn > 0
