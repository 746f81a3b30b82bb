SELECT * EXCLUDE (dwh_create_date) FROM silver_crm_prd_info WHERE prd_end_dt < prd_start_dt
