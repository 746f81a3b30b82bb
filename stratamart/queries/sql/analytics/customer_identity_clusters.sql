WITH RECURSIVE numbers AS (
    SELECT DISTINCT cst_id, upper(trim(cst_key, ' ')) AS number FROM drop_null_keys WHERE number <> ''),
reached (customer_id, other_id) AS (
    SELECT DISTINCT cst_id, cst_id FROM drop_null_keys
    UNION
    SELECT customer_id, b.cst_id
    FROM reached JOIN numbers AS a ON other_id = a.cst_id JOIN numbers AS b ON a.number = b.number)
SELECT customer_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY 1
