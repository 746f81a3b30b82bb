SELECT customer_id, row_number() OVER (ORDER BY first_batch NULLS FIRST, customer_id) AS customer_key, first_batch
FROM (
    SELECT cst_id AS customer_id, CASE WHEN count(batch_no) = count(*) THEN min(batch_no) END AS first_batch
    FROM customer_versions
    GROUP BY ALL)
