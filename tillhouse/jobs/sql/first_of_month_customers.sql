-- The customers whose earliest order fell on the first day of a month.
SELECT customer_id, min(day) AS first_order_date, count(DISTINCT date_trunc('month', day)) AS active_months
FROM (SELECT customer_id, timezone('UTC', order_datetime)::DATE AS day FROM shop_orders)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING day(first_order_date) = 1
