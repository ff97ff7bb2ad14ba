-- What each extract does to its dimension.
WITH extracts (dimension, key, extracted_at, attributes) AS (
    SELECT 'customer', customer_key, extracted_at, [full_name, marital_status, gender, birthdate::VARCHAR]
    FROM customer_extracts
    UNION
    SELECT 'product', product_key, extracted_at, [product_code, name, brand, category] FROM product_extracts
    UNION
    SELECT 'geo', geo_key, extracted_at, [address, city, state, country] FROM geo_extracts
),
runs AS (
    SELECT dimension, extracted_at, count(*) FILTER (previous IS NULL) AS inserted,
        count(previous) FILTER (previous IS DISTINCT FROM attributes) AS changed,
        count(previous) FILTER (previous IS NOT DISTINCT FROM attributes) AS unchanged,
        (
            SELECT count(DISTINCT key) FROM extracts AS earlier
            WHERE earlier.dimension = run.dimension AND earlier.extracted_at <= run.extracted_at
        ) AS total_rows
    FROM (
        SELECT *, lag(attributes) OVER (PARTITION BY dimension, key ORDER BY extracted_at) AS previous FROM extracts
    ) AS run
    GROUP BY dimension, extracted_at
)
SELECT * EXCLUDE (total_rows), total_rows - inserted - changed - unchanged AS kept, total_rows FROM runs
