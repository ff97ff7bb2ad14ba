-- Each country's distinct buyers on every date and in the 30 days ending on it.
WITH sales AS (
    SELECT DISTINCT country, timezone('UTC', order_datetime)::DATE AS day, customer_id
    FROM shop_orders
    JOIN shop_locations USING (location_id)
    WHERE customer_id IS NOT NULL
),
calendar AS (
    SELECT country, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS order_date
    FROM sales
    GROUP BY country
)
SELECT calendar.country, order_date, count(DISTINCT customer_id) FILTER (day = order_date) AS customers_1d,
    count(DISTINCT customer_id) AS customers_30d
FROM calendar
LEFT JOIN sales ON sales.country IS NOT DISTINCT FROM calendar.country AND day BETWEEN order_date - 29 AND order_date
GROUP BY ALL
