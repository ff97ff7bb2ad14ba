-- Each key as its last extract has it, stamped with its first and its last extract.
SELECT customer_key, full_name, marital_status, gender, birthdate,
    min(extracted_at) OVER (PARTITION BY customer_key) AS created_at, extracted_at AS updated_at
FROM customer_extracts
QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY extracted_at DESC) = 1
