-- The fields of the good lines, with null for an empty one.
SELECT feed, file_id, list_transform(fields, lambda field: nullif(field, '')) AS f
FROM feed_faults
WHERE reason IS NULL
