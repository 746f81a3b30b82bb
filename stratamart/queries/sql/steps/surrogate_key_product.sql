SELECT product_key, start_date, product_number FROM gold_dim_products
