SELECT cst_id, (row_number() OVER in_time)::INTEGER AS version_no, unnest(attributes), cst_create_date AS valid_from,
       lead(cst_create_date) OVER in_time - 1 AS valid_to, lead(cst_id) OVER in_time IS NULL AS is_current
FROM (
    SELECT *
    FROM (
        SELECT cst_id, cst_create_date,
               struct_pack(cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr) AS attributes
        FROM customer_versions
        QUALIFY row_number() OVER (
            PARTITION BY cst_id, cst_create_date ORDER BY batch_no DESC NULLS LAST, tie_rank) = 1)
    QUALIFY lag(attributes) OVER (PARTITION BY cst_id ORDER BY cst_create_date NULLS FIRST) IS DISTINCT FROM attributes)
WINDOW in_time AS (PARTITION BY cst_id ORDER BY cst_create_date NULLS FIRST)
