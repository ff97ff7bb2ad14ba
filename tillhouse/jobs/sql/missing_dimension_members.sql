-- The ids that orders use and their table lacks.
WITH unknown AS (
    SELECT 'product' AS dimension, product_id AS member_id, order_datetime, total_amount
    FROM shop_orders ANTI JOIN shop_products USING (product_id)
    UNION ALL
    SELECT 'location', location_id, order_datetime, total_amount
    FROM shop_orders ANTI JOIN shop_locations USING (location_id)
    UNION ALL
    SELECT 'customer', customer_id, order_datetime, total_amount
    FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
)
SELECT dimension, member_id, min(order_datetime) AS first_order_at, count(*) AS order_count,
    coalesce(sum(round(total_amount::DOUBLE * 100)::BIGINT), 0) / 100 AS revenue
FROM unknown
WHERE member_id IS NOT NULL
GROUP BY ALL
