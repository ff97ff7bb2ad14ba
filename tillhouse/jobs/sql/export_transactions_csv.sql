-- The wide transactions as an export holds them: times and dates as text, empty text as null.
SELECT order_id, strftime(timezone('UTC', order_datetime), '%Y-%m-%d %-H:%-M:%-S') AS order_datetime,
    nullif(product_code, '') AS product_code, nullif(name, '') AS name, nullif(brand, '') AS brand,
    nullif(category, '') AS category, total_quantity, total_amount,
    nullif(address, '') AS address, nullif(city, '') AS city, nullif(state, '') AS state,
    nullif(country, '') AS country, nullif(full_name, '') AS full_name,
    nullif(marital_status, '') AS marital_status, nullif(gender, '') AS gender,
    strftime(birthdate, '%Y-%m-%d') AS birthdate
FROM shop_orders
JOIN shop_products USING (product_id)
JOIN shop_locations USING (location_id)
JOIN shop_customers USING (customer_id)
