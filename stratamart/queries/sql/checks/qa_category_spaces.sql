SELECT *
FROM erp_px_cat_g1v2
WHERE len(list_filter([cat, subcat, maintenance], lambda label: regexp_matches(label, '^ +[^ ]'))) > 0
