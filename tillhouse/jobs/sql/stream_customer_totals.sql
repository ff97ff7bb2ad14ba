-- Each customer's profile over all orders.
SELECT customer_id, min(order_datetime) AS first_order_at, max(order_datetime) AS last_order_at,
    count(*) AS order_count, coalesce(sum(round(total_amount::DOUBLE * 100)::BIGINT), 0) / 100 AS revenue,
    first(location_id ORDER BY order_datetime DESC, order_id DESC) AS last_location_id
FROM shop_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
