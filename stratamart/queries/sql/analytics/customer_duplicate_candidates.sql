-- DuckDB's levenshtein counts bytes, so one edit is tested on characters: equal but for one place.
WITH people AS (
    SELECT DISTINCT cst_id, bdate, lower(cst_firstname || ' ' || cst_lastname) AS name
    FROM enrich_customer_demographics
    WHERE cst_firstname <> '' AND cst_lastname <> '')
SELECT a.cst_id AS customer_id_a, b.cst_id AS customer_id_b, min(a.bdate) AS birth_date,
       (a.name <> b.name)::INTEGER AS name_distance
FROM people AS a JOIN people AS b ON a.bdate = b.bdate AND a.cst_id < b.cst_id
WHERE list_bool_or(list_transform(range(length(a.name) + 1), lambda i:
    left(a.name, i) = left(b.name, i)
    AND (substr(a.name, i + 2) IN (substr(b.name, i + 1), substr(b.name, i + 2))
         OR substr(a.name, i + 1) = substr(b.name, i + 2))))
GROUP BY ALL
