-- Every row of the three gold objects as one value, with its keys and, for a dimension, whom its key stands for.
SELECT 'dim_customers' AS object_name, to_json(c)::VARCHAR AS content, customer_id::VARCHAR AS entity,
       customer_key, NULL::BIGINT AS product_key
FROM gold_dim_customers AS c
UNION ALL SELECT 'dim_products', to_json(p)::VARCHAR, product_number, NULL, product_key FROM gold_dim_products AS p
UNION ALL SELECT 'fact_sales', to_json(f)::VARCHAR, NULL, customer_key, product_key FROM gold_fact_sales AS f
