SELECT fact.*, customer.* RENAME (customer_key AS dim_customer_key), product.* RENAME (product_key AS dim_product_key)
FROM gold_fact_sales AS fact
LEFT JOIN gold_dim_customers AS customer ON fact.customer_key = customer.customer_key
LEFT JOIN gold_dim_products AS product ON fact.product_key = product.product_key
WHERE customer.customer_key IS NULL OR product.product_key IS NULL
