SELECT 'bronze' AS layer, 'cst_id' AS column_name, cst_id AS id_value, duplicate_count FROM duplicate_keys
UNION ALL SELECT 'silver', 'cst_id', * FROM qa_customer_id_unique
UNION ALL SELECT 'silver', 'prd_id', * FROM qa_product_id_unique
