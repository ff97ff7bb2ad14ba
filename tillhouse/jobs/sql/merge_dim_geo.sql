-- Each key as its last extract has it, stamped with its first and its last extract.
SELECT geo_key, address, city, state, country,
    min(extracted_at) OVER (PARTITION BY geo_key) AS created_at, extracted_at AS updated_at
FROM geo_extracts
QUALIFY row_number() OVER (PARTITION BY geo_key ORDER BY extracted_at DESC) = 1
