-- Each brand's share of its category's revenue.
WITH brands AS (
    SELECT category, brand, count(DISTINCT product_id) AS product_count, count(*) AS order_count,
        coalesce(sum(round(total_amount::DOUBLE * 100)::BIGINT), 0) AS cents
    FROM shop_orders
    JOIN shop_products USING (product_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (cents), cents / 100 AS revenue,
    round(10000 * cents / nullif(sum(cents) OVER (PARTITION BY category), 0))::BIGINT / 100 AS revenue_pct_share
FROM brands
