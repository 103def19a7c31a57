WITH k AS (
  SELECT *, CASE WHEN qr_code IS NOT NULL THEN strip_accents(lower(rtrim(qr_code))) END AS qk FROM products),
r AS (
  SELECT id, list_filter([
    CASE WHEN name IS NULL OR trim(name) = '' THEN 'null_name' END,
    CASE WHEN category IS NULL OR trim(category) = '' THEN 'null_category' END,
    CASE WHEN stock IS NULL THEN 'null_stock' END,
    CASE WHEN stock < 0 THEN 'negative_stock' END,
    CASE WHEN qk IS NOT NULL AND count(*) OVER (PARTITION BY qk) > 1 THEN 'dup_qr_code' END,
    CASE WHEN qr_code IS NULL THEN 'null_qr_code' END], lambda x: x IS NOT NULL) AS reasons
  FROM k)
SELECT id, len(reasons) = 0 AS accepted, reasons FROM r
