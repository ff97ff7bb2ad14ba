-- Each key as its last extract has it, stamped with its first and its last extract.
SELECT product_key, product_code, name, brand, category,
    min(extracted_at) OVER (PARTITION BY product_key) AS created_at, extracted_at AS updated_at
FROM product_extracts
QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY extracted_at DESC) = 1
