-- Every data line with its leftmost fault, if it has one.
SELECT feed, file_id, line_text, fields,
       CASE WHEN len(fields) <> len(names) THEN 'field_count' ELSE faults[1].reason END AS reason,
       CASE WHEN len(fields) = len(names) THEN faults[1].name END AS column_name
FROM (
    SELECT *, list_filter(list_transform(range(1, len(names) + 1), lambda i: {'name': names[i], 'reason': CASE
        WHEN fields[i] = '' THEN NULL
        WHEN types[i] = 'text' AND length(fields[i]) > 50 THEN 'too_long'
        WHEN types[i] IN ('int', 'bigint') AND NOT regexp_full_match(fields[i], '-?[0-9]+') THEN 'bad_integer'
        WHEN types[i] = 'int' AND try_cast(fields[i] AS INTEGER) IS NULL THEN 'bad_integer'
        WHEN types[i] = 'bigint' AND try_cast(fields[i] AS BIGINT) IS NULL THEN 'bad_integer'
        WHEN types[i] IN ('date', 'timestamp') AND fields[i] LIKE '0000%' THEN 'bad_date'
        WHEN types[i] = 'timestamp'
             AND strftime(try_strptime(fields[i], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = fields[i] THEN NULL
        WHEN types[i] IN ('date', 'timestamp')
             AND strftime(try_strptime(fields[i], '%Y-%m-%d'), '%Y-%m-%d') IS DISTINCT FROM fields[i] THEN 'bad_date'
        END}), lambda fault: fault.reason IS NOT NULL) AS faults
    FROM feed_fields JOIN feed_layouts USING (feed))
