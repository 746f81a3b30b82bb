SELECT feed, file_id, line_text, reason, column_name FROM feed_faults WHERE reason IS NOT NULL
