SELECT *, violations = 0 AS passed
FROM (
    SELECT 'dim_customer_key_unique' AS check_name, count(*) AS rows_checked,
           (SELECT count(*) FROM qa_dim_customer_key_unique) AS violations
    FROM gold_dim_customers
    UNION ALL
    SELECT 'dim_product_key_unique', count(*), (SELECT count(*) FROM qa_dim_product_key_unique) FROM gold_dim_products
    UNION ALL
    SELECT 'fact_orphans', count(*), (SELECT count(*) FROM qa_fact_orphans) FROM gold_fact_sales)
