-- What each of three refreshes reads from silver and leaves in gold. Every extract is one commit.
WITH priced AS (
    SELECT product_id FROM shop_orders GROUP BY ALL HAVING count(total_amount) > 0 AND sum(total_quantity) <> 0
),
changes AS (
    SELECT 'customer' AS dimension, customer_key AS id, extracted_at, birthdate IS NOT NULL AS is_derived
    FROM customer_extracts
    UNION
    SELECT 'product', product_key, extracted_at, product_id IS NOT NULL
    FROM product_extracts LEFT JOIN priced ON product_key = product_id
),
runs AS (
    SELECT unnest(['customer', 'product']) AS dimension, run_no,
        passed::TIMESTAMPTZ AS passed, seen::TIMESTAMPTZ AS seen
    FROM (
        VALUES (1, '-infinity', '2024-09-01 00:00:00+00'),
            (2, '2024-09-01 00:00:00+00', '2025-01-01 00:00:00+00'),
            (3, '2025-01-01 00:00:00+00', 'infinity')
    ) AS schedule(run_no, passed, seen)
),
visible AS (
    SELECT runs.dimension, run_no, id, extracted_at, is_derived, extracted_at < passed AS is_known,
        max(extracted_at) FILTER (extracted_at < passed) OVER (PARTITION BY runs.dimension, run_no) AS read_from,
        extracted_at = max(extracted_at) OVER (PARTITION BY runs.dimension, run_no, id) AS is_newest
    FROM runs LEFT JOIN changes ON changes.dimension = runs.dimension AND extracted_at < seen
)
SELECT dimension, run_no, read_from,
    count(DISTINCT extracted_at) FILTER (read_from IS NULL OR extracted_at >= read_from) AS commits_read,
    count(DISTINCT id) - count(DISTINCT id) FILTER (is_known) AS inserted,
    count(DISTINCT id) FILTER (read_from IS NULL OR extracted_at >= read_from) - inserted AS updated,
    count(DISTINCT id) AS total_rows,
    count(id) FILTER (is_newest AND is_derived) AS derived_rows
FROM visible
GROUP BY dimension, run_no, read_from
