SELECT 'dim_customers' AS view_name, count(*) AS row_count, count(*) - count(country) AS unmatched_rows
FROM gold_dim_customers
UNION ALL SELECT 'dim_products', count(*), count(*) - count(category) FROM gold_dim_products
UNION ALL SELECT 'fact_sales', count(*), count(*) - count(product_key + customer_key) FROM gold_fact_sales
