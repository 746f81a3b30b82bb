SELECT feed, file_id, len(found)::INTEGER AS field_count,
       CASE WHEN found IS NULL THEN 'missing' WHEN found = names THEN 'match'
            WHEN list_sort(found) = list_sort(names) THEN 'reordered' ELSE 'different' END AS verdict,
       CASE WHEN found IS NOT NULL
            THEN list_filter(range(1, len(found) + 2), lambda i: found[i] IS DISTINCT FROM names[i])[1]
       END::INTEGER AS first_mismatch
FROM (
    SELECT feed, file_id,
           list_transform(string_split(regexp_replace(header, '^\x{FEFF}|\r$', '', 'g'), ','),
                          lambda name: lower(trim(name, ' '))) AS found
    FROM (SELECT feed, file_id, max(line_text) FILTER (line_no = 1) AS header FROM feed_file_lines GROUP BY ALL))
JOIN feed_layouts USING (feed)
