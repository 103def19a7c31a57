SELECT * FROM products
WHERE is_active
  AND (coalesce(contains(strip_accents(lower(name)), strip_accents(lower('$product_term'))), false)
       OR coalesce(contains(strip_accents(lower(description)), strip_accents(lower('$product_term'))), false))
