-- Totals per country for a range of dates.
SELECT country, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(round(total_amount::DOUBLE * 100)::BIGINT), 0) / 100 AS revenue
FROM shop_orders
JOIN shop_locations USING (location_id)
WHERE timezone('UTC', order_datetime)::DATE BETWEEN DATE '2024-11-15' AND DATE '2024-12-31'
GROUP BY country
