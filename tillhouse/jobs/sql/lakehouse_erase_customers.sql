-- What each table loses when the customers without a transaction since October 2024 are erased.
WITH customers AS (
    SELECT count(*) AS orders, list_count([full_name, marital_status, gender, birthdate::VARCHAR]) AS filled,
        filled > 0 AND max(coalesce(order_datetime, landed_at)) < TIMESTAMPTZ '2024-10-01 00:00:00+00' AS expires
    FROM transactions_raw
    GROUP BY full_name, marital_status, gender, birthdate
)
SELECT unnest(['customer_raw', 'dim_customer_raw', 'customer_changes', 'dim_customers']) AS object_name,
    count(*) AS rows_before, count(*) FILTER (expires) AS rows_erased, count(*) FILTER (NOT expires) AS rows_after
FROM customers
UNION ALL
SELECT 'transactions_raw', coalesce(sum(orders), 0)::BIGINT AS total,
    coalesce(sum(orders) FILTER (expires), 0)::BIGINT, total
FROM customers
UNION ALL
SELECT 'fact_order', coalesce(sum(orders), 0)::BIGINT AS total,
    coalesce(sum(orders) FILTER (expires AND filled = 4), 0)::BIGINT, total
FROM customers
