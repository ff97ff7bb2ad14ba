-- Customers, orders and sales per country.
SELECT country, count(DISTINCT customer_id) AS total_customers, count(*) AS total_orders,
    sum(round(total_amount::DOUBLE * 100)::BIGINT) / 100 AS total_sales
FROM shop_orders
JOIN shop_locations USING (location_id)
GROUP BY country
