-- The orders whose key now bears another name and another birthdate, and the key that their customer holds.
WITH extracts AS (
    SELECT DISTINCT customer_key, extracted_at, full_name, birthdate FROM customer_extracts
),
latest AS (
    FROM extracts QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY customer_key)
)
SELECT order_id, order_datetime, held.customer_key, min(holder.customer_key) AS current_key,
    CASE count(holder.customer_key) WHEN 0 THEN 'no_key' WHEN 1 THEN 'moved' ELSE 'several_keys' END AS status
FROM shop_orders
ASOF JOIN extracts AS held ON held.customer_key = customer_id AND held.extracted_at <= order_datetime
JOIN latest ON latest.customer_key = held.customer_key
    AND latest.full_name IS DISTINCT FROM held.full_name AND latest.birthdate IS DISTINCT FROM held.birthdate
LEFT JOIN latest AS holder
    ON holder.full_name IS NOT DISTINCT FROM held.full_name AND holder.birthdate IS NOT DISTINCT FROM held.birthdate
GROUP BY order_id, order_datetime, held.customer_key
