-- Every product's average price at the end of 2024 and over all orders.
WITH sales AS (
    SELECT product_id, round(total_amount::DOUBLE * 100)::BIGINT AS cents, total_quantity AS units,
        order_datetime < TIMESTAMPTZ '2025-01-01 00:00:00+00' AS is_old
    FROM shop_products
    LEFT JOIN shop_orders USING (product_id)
)
SELECT product_id,
    (round(sum(cents) FILTER (is_old) / nullif(sum(units) FILTER (is_old), 0))::BIGINT / 100)::FLOAT AS old_cost,
    (round(sum(cents) / nullif(sum(units), 0))::BIGINT / 100)::FLOAT AS product_cost,
    old_cost IS DISTINCT FROM product_cost AS is_stale
FROM sales
GROUP BY product_id
