-- Each country's monthly buyers who are in their first month, and the others.
WITH purchases AS (
    SELECT customer_id, location_id, date_trunc('month', timezone('UTC', order_datetime))::DATE AS month,
        min(month) OVER (PARTITION BY customer_id) AS first_month
    FROM shop_orders
    WHERE customer_id IS NOT NULL
)
SELECT country, month, count(DISTINCT customer_id) FILTER (month = first_month) AS new_customers,
    count(DISTINCT customer_id) FILTER (month > first_month) AS returning_customers
FROM purchases
JOIN shop_locations USING (location_id)
GROUP BY ALL
