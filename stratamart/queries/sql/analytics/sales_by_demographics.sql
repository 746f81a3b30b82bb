SELECT *, total_sales / nullif(sum(total_sales) OVER (PARTITION BY country), 0) AS country_share
FROM (
    SELECT country, gender, marital_status,
           CASE WHEN order_date >= birth_date
                THEN (strftime(order_date, '%Y%m%d')::INTEGER - strftime(birth_date, '%Y%m%d')::INTEGER) // 100000 * 10
           END AS age_decade,
           count(DISTINCT customer_key) AS customer_count, count(*) AS line_count,
           coalesce(sum(sales_amount), 0)::BIGINT AS total_sales
    FROM wide_fact
    WHERE customer_key IS NOT NULL
    GROUP BY ALL)
