WITH refreshed AS (
    SELECT *
    FROM customer_versions
    QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, tie_rank) = 1)
SELECT *
FROM (
    SELECT n.cst_id,
           unnest(['cst_key', 'cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr', 'cst_create_date'])
               AS column_name,
           if(o.cst_id IS NULL, 'added', 'changed') AS change_type,
           unnest([o.cst_key, o.cst_firstname, o.cst_lastname, o.cst_marital_status, o.cst_gndr,
                   o.cst_create_date::VARCHAR]) AS old_value,
           unnest([n.cst_key, n.cst_firstname, n.cst_lastname, n.cst_marital_status, n.cst_gndr,
                   n.cst_create_date::VARCHAR]) AS new_value
    FROM refreshed AS n LEFT JOIN silver_crm_cust_info AS o ON n.cst_id = o.cst_id)
WHERE old_value IS DISTINCT FROM new_value
