-- Each customer's runs of orders with pauses of at most 30 minutes.
WITH paused AS (
    SELECT *, order_datetime > lag(order_datetime) OVER in_order + INTERVAL 30 MINUTES AS after_pause
    FROM shop_orders
    WHERE customer_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY order_datetime)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY order_datetime) AS session_no
    FROM paused
)
SELECT customer_id, min(order_datetime) AS session_start, max(order_datetime) AS last_order_at,
    count(*) AS order_count, coalesce(sum(round(total_amount::DOUBLE * 100)::BIGINT), 0) / 100 AS revenue
FROM numbered
GROUP BY customer_id, session_no
