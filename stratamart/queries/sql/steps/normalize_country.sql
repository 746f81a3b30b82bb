SELECT country,
       coalesce(MAP {'USA': 'USA', 'US': 'USA', 'UNITED STATES': 'USA', 'DE': 'Germany', 'GERMANY': 'Germany',
                     'FRANCE': 'France', 'CANADA': 'Canada', 'UNITED KINGDOM': 'UK', 'AUSTRALIA': 'Australia'
                    }[upper(trim(country, ' '))], 'N/A') AS result,
       count(*) AS row_count
FROM erp_loc_a101
GROUP BY ALL
