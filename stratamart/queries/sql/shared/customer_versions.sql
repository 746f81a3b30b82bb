-- Every customer version with an id, from the extract (null batch) and the deliveries, cleansed.
-- tie_rank orders the raw values of a customer's versions.
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(rtrim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'N/A' END
           AS cst_marital_status,
       CASE upper(rtrim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'N/A' END AS cst_gndr,
       cst_create_date, batch_no, received_at,
       rank() OVER (PARTITION BY cst_id
                    ORDER BY v.cst_key NULLS FIRST, v.cst_firstname NULLS FIRST, v.cst_lastname NULLS FIRST,
                             v.cst_marital_status NULLS FIRST, v.cst_gndr NULLS FIRST) AS tie_rank
FROM (SELECT * FROM crm_cust_info UNION ALL BY NAME SELECT * FROM crm_cust_updates) AS v
WHERE cst_id IS NOT NULL
