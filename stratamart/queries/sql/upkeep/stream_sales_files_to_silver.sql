WITH crm_sales_details AS (SELECT * FROM csv_typed_ingest)
SELECT * EXCLUDE (dwh_create_date) FROM (${silver_crm_sales_details})
