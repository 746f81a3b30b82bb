SELECT f[1] AS cid, f[2] AS country FROM feed_good_lines WHERE feed = 'erp_loc_a101'
