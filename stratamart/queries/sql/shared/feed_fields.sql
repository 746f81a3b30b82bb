-- The data lines of the archived CSV files, split into fields.
SELECT feed, file_id, line_no, text AS line_text, string_split(text, ',') AS fields
FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS text FROM feed_file_lines)
WHERE line_no <> 1 AND text <> ''
