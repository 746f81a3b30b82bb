SELECT * EXCLUDE (file_id) FROM csv_typed_ingest
