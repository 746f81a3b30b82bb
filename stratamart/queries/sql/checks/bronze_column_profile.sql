WITH cells AS (
    SELECT 'crm_cust_info' AS feed, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', [UNPACK(COLUMNS(*)::VARCHAR)] FROM crm_prd_info
    UNION ALL SELECT 'crm_sales_details', [UNPACK(COLUMNS(*)::VARCHAR)] FROM crm_sales_details
    UNION ALL SELECT 'erp_cust_az12', [UNPACK(COLUMNS(*)::VARCHAR)] FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', [UNPACK(COLUMNS(*)::VARCHAR)] FROM erp_loc_a101
    UNION ALL SELECT 'erp_px_cat_g1v2', [UNPACK(COLUMNS(*)::VARCHAR)] FROM erp_px_cat_g1v2),
counted AS (
    SELECT feed, place, cell, count(*) AS n
    FROM (SELECT feed, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell FROM cells)
    GROUP BY ALL)
SELECT feed AS table_name, names[place] AS column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count, count(cell) AS distinct_count,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
       (min(length(cell)) FILTER (types[place] = 'text'))::INTEGER AS min_length,
       (max(length(cell)) FILTER (types[place] = 'text'))::INTEGER AS max_length
FROM (SELECT *, generate_subscripts(names, 1) AS place FROM feed_layouts)
LEFT JOIN counted USING (feed, place)
GROUP BY 1, 2
