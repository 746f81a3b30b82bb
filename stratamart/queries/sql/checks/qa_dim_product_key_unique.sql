SELECT 'computed' AS store_name, product_key, count(*) AS duplicate_count
FROM gold_dim_products
GROUP BY ALL
HAVING duplicate_count > 1
