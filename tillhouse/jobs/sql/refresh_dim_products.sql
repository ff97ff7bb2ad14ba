-- The product dimension after two runs, each priced from the orders it could see.
WITH upserts AS (
    SELECT * FROM product_feed WHERE change_type IN ('insert', 'update_postimage')
),
first_run AS (
    SELECT *, 2024 AS run_year
    FROM upserts
    WHERE commit_timestamp < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY commit_version DESC, change_type DESC) = 1
),
written AS (
    SELECT * FROM first_run
    UNION ALL
    SELECT *, 2025 FROM upserts WHERE commit_timestamp >= ALL (SELECT updated_at FROM first_run)
),
dimension AS (
    SELECT *
    FROM written
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_key ORDER BY run_year DESC, commit_version DESC, change_type DESC
    )
),
costs AS (
    SELECT product_id AS product_key, run_year,
        round(sum(round(total_amount::DOUBLE * 100)::BIGINT) / nullif(sum(total_quantity), 0))::BIGINT / 100 AS cost
    FROM (
        SELECT *, 2024 AS run_year FROM shop_orders WHERE order_datetime < TIMESTAMPTZ '2025-01-01 00:00:00+00'
        UNION ALL
        SELECT *, 2025 FROM shop_orders
    )
    GROUP BY ALL
)
SELECT product_key AS product_id, upper(replace(product_code, 'ß', 'ss')) AS product_code, name, brand, category,
    cost::FLOAT AS product_cost, updated_at
FROM dimension
LEFT JOIN costs USING (product_key, run_year)
