-- The orders with a null or unknown id.
WITH checked AS (
    SELECT order_id,
        CASE WHEN product_id IS NULL THEN 'missing'
            WHEN product_id IN (SELECT product_id FROM shop_products) THEN 'ok'
            ELSE 'unknown' END AS product_status,
        CASE WHEN location_id IS NULL THEN 'missing'
            WHEN location_id IN (SELECT location_id FROM shop_locations) THEN 'ok'
            ELSE 'unknown' END AS location_status,
        CASE WHEN customer_id IS NULL THEN 'missing'
            WHEN customer_id IN (SELECT customer_id FROM shop_customers) THEN 'ok'
            ELSE 'unknown' END AS customer_status,
        total_amount
    FROM shop_orders
)
SELECT * FROM checked WHERE product_status <> 'ok' OR location_status <> 'ok' OR customer_status <> 'ok'
