SELECT product_number, total_sales, sales_rank, upto / everything AS cumulative_share,
       CASE WHEN (upto - total_sales) * 100 < everything * 80 THEN 'A'
            WHEN (upto - total_sales) * 100 < everything * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS sales_rank, sum(total_sales) OVER ranking AS upto,
           sum(total_sales) OVER () AS everything
    FROM (SELECT product_number, sum(sales_amount)::BIGINT AS total_sales FROM named_lines GROUP BY ALL)
    WHERE product_number IS NOT NULL AND total_sales > 0
    WINDOW ranking AS (ORDER BY total_sales DESC, product_number))
