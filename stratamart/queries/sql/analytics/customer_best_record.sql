SELECT cst_id,
       coalesce(list_filter(keys, lambda v: trim(v, ' ') <> '')[1], keys[1]) AS cst_key,
       coalesce(list_filter(first_names, lambda v: v <> '')[1], first_names[1]) AS cst_firstname,
       coalesce(list_filter(last_names, lambda v: v <> '')[1], last_names[1]) AS cst_lastname,
       coalesce(list_filter(statuses, lambda v: v <> 'N/A')[1], 'N/A') AS cst_marital_status,
       coalesce(list_filter(genders, lambda v: v <> 'N/A')[1], 'N/A') AS cst_gndr,
       dates[1] AS cst_create_date,
       (cst_key IS DISTINCT FROM keys[1])::INTEGER + (cst_firstname IS DISTINCT FROM first_names[1])::INTEGER
           + (cst_lastname IS DISTINCT FROM last_names[1])::INTEGER + (cst_marital_status <> statuses[1])::INTEGER
           + (cst_gndr <> genders[1])::INTEGER AS filled_count
FROM (
    SELECT cst_id, list(cst_key ORDER BY place) AS keys, list(cst_firstname ORDER BY place) AS first_names,
           list(cst_lastname ORDER BY place) AS last_names, list(cst_marital_status ORDER BY place) AS statuses,
           list(cst_gndr ORDER BY place) AS genders, list(cst_create_date ORDER BY place) AS dates
    FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, tie_rank) AS place
          FROM customer_versions
          WHERE batch_no IS NULL)
    GROUP BY 1)
