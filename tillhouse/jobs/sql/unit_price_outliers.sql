-- The orders priced over three times above or below their product's median.
WITH prices AS (
    SELECT order_id, product_id, round(round(total_amount::DOUBLE * 100)::BIGINT / total_quantity)::BIGINT AS cents
    FROM shop_orders
    WHERE product_id IS NOT NULL AND total_quantity > 0 AND total_amount > 0
),
medians AS (
    SELECT product_id, list(cents ORDER BY cents)[(count(*) + 1) // 2] AS middle FROM prices GROUP BY product_id
)
SELECT order_id, product_id, cents / 100 AS unit_price, middle / 100 AS median_price
FROM prices
JOIN medians USING (product_id)
WHERE cents > 3 * middle OR 3 * cents < middle
