SELECT DISTINCT cst_id, cst_key, cst_gndr AS crm_gender, gen AS erp_gender
FROM enrich_customer_demographics
WHERE (cst_gndr, gen) IN (('Male', 'Female'), ('Female', 'Male'))
