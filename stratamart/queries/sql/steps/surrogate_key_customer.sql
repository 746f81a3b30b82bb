SELECT customer_key, customer_id FROM gold_dim_customers
