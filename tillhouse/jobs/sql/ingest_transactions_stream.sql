-- Every landed row, unchanged.
SELECT * EXCLUDE (source_file, landed_at) FROM transactions_raw
