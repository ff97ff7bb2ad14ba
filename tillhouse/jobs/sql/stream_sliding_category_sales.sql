-- Orders and revenue per category in every seven-day window that starts at a UTC midnight.
WITH windowed AS (
    SELECT category, total_amount, timezone('UTC', order_datetime)::DATE - unnest(range(7))::INT AS first_day
    FROM shop_orders
    LEFT JOIN shop_products USING (product_id)
)
SELECT timezone('UTC', first_day::TIMESTAMP) AS window_start, timezone('UTC', (first_day + 7)::TIMESTAMP) AS window_end,
    category, count(*) AS order_count, coalesce(sum(round(total_amount::DOUBLE * 100)::BIGINT), 0) / 100 AS revenue
FROM windowed
GROUP BY ALL
