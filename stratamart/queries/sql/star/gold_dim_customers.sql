SELECT row_number() OVER (ORDER BY customer_id, country NULLS FIRST, gender, birth_date NULLS FIRST) AS customer_key, *
FROM (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, country, cst_marital_status,
           if(cst_gndr = 'N/A' AND gen IS NOT NULL, gen, cst_gndr), bdate, cst_create_date
    FROM enrich_customer_demographics
    LEFT JOIN silver_erp_loc_a101 ON upper(rtrim(cst_key, ' ')) = upper(rtrim(cid, ' '))
) AS joined (customer_id, customer_number, first_name, last_name, country, marital_status, gender, birth_date,
             create_date)
