-- The customers who appear under more than one key.
SELECT full_name, marital_status, gender, birthdate, count(DISTINCT customer_key) AS key_count,
    first(customer_key ORDER BY extracted_at, customer_key) AS first_key,
    first(customer_key ORDER BY extracted_at DESC, customer_key) AS last_key
FROM customer_extracts
GROUP BY ALL
HAVING key_count > 1
