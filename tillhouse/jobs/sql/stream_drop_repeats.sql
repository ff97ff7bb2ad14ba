-- One row per set of copies, whenever they landed.
SELECT DISTINCT source_file, * EXCLUDE (source_file, landed_at) FROM transactions_raw
