SELECT category, CAST(count(*) AS BIGINT) AS product_count, CAST(sum(stock) AS BIGINT) AS total_stock,
       avg(stock) AS avg_stock, min(stock) AS min_stock, max(stock) AS max_stock
FROM products WHERE is_active GROUP BY category
