SELECT 'computed' AS store_name, customer_key, count(*) AS duplicate_count
FROM gold_dim_customers
GROUP BY ALL
HAVING duplicate_count > 1
