SELECT order_number AS sls_ord_num, product_number, order_date AS sls_order_dt, price AS sls_price, median_price
FROM named_lines
JOIN (SELECT product_number, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
      FROM named_lines
      WHERE price > 0
      GROUP BY 1
      HAVING count(*) >= 5) USING (product_number)
WHERE price > 0 AND (price > 3 * median_price OR 3 * price < median_price)
