-- Totals by city, state, country and overall.
SELECT CASE grouping(country, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all' END
        AS geo_level,
    country, state, city, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(round(total_amount::DOUBLE * 100)::BIGINT), 0) / 100 AS revenue
FROM shop_orders
JOIN shop_locations USING (location_id)
GROUP BY ROLLUP (country, state, city)
HAVING count(*) > 0
