SELECT * EXCLUDE (product_number, customer_id) FROM named_lines
