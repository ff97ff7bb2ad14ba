-- Each customer's fifth by recency, frequency and spend.
WITH customers AS (
    SELECT customer_id,
        (
            (SELECT max(timezone('UTC', order_datetime)::DATE) FROM shop_orders)
            - max(timezone('UTC', order_datetime)::DATE)
        )::INT AS recency_days,
        count(*) AS order_count, coalesce(sum(round(total_amount::DOUBLE * 100)::BIGINT), 0) / 100 AS revenue
    FROM shop_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS spend_score
FROM customers
