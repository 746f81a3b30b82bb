SELECT min(prd_cat_id) AS prd_cat_id, prd_line, count(*) AS row_count
FROM silver_crm_prd_info AS p
GROUP BY upper(rtrim(p.prd_cat_id, ' ')), prd_line
