WITH r AS (
  SELECT l.id, list_filter([
    CASE WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.id = l.user_id) THEN 'unknown_user' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.id = l.product_id) THEN 'unknown_product' END,
    CASE WHEN l.approved_by IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users a WHERE a.id = l.approved_by) THEN 'unknown_approver' END,
    CASE WHEN l.return_date IS NULL THEN 'null_return_date' END,
    CASE WHEN l.status IS NULL OR l.status NOT IN ('active', 'returned', 'overdue') THEN 'bad_status' END,
    CASE WHEN l.actual_return_date < l.loan_date THEN 'return_before_loan' END], lambda x: x IS NOT NULL) AS reasons
  FROM loans l)
SELECT id, len(reasons) = 0 AS accepted, reasons FROM r
