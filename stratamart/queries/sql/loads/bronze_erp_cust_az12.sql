SELECT f[1] AS cid, f[2]::DATE AS bdate, f[3] AS gen FROM feed_good_lines WHERE feed = 'erp_cust_az12'
