WITH outside AS (SELECT column_name FROM qa_value_domains WHERE NOT is_allowed)
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'customer_id_unique' AS check_name, count(*) AS violations FROM qa_customer_id_unique
    UNION ALL SELECT 'product_id_unique', count(*) FROM qa_product_id_unique
    UNION ALL SELECT 'customer_key_spaces', count(*) FROM qa_customer_key_spaces
    UNION ALL SELECT 'product_name_spaces', count(*) FROM qa_product_name_spaces
    UNION ALL SELECT 'category_spaces', count(*) FROM qa_category_spaces
    UNION ALL SELECT 'marital_status_domain', count(*) FROM outside WHERE column_name = 'cst_marital_status'
    UNION ALL SELECT 'product_line_domain', count(*) FROM outside WHERE column_name = 'prd_line'
    UNION ALL SELECT 'gender_domain', count(*) FROM outside WHERE column_name = 'gen'
    UNION ALL SELECT 'country_domain', count(*) FROM outside WHERE column_name = 'country'
    UNION ALL SELECT 'maintenance_domain', count(*) FROM outside WHERE column_name = 'maintenance'
    UNION ALL SELECT 'product_cost_valid', count(*) FROM qa_product_cost_valid
    UNION ALL SELECT 'product_date_order', count(*) FROM qa_product_date_order
    UNION ALL SELECT 'sales_date_order', count(*) FROM qa_sales_date_order
    UNION ALL SELECT 'sales_arithmetic', count(*) FROM qa_sales_arithmetic
    UNION ALL SELECT 'birthdate_range', count(*) FROM qa_birthdate_range
    UNION ALL SELECT 'raw_due_date_valid', count(*) FROM qa_raw_due_date_valid)
