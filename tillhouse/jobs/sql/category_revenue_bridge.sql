-- Each category's change in revenue from one month to the next, by cause.
WITH sales AS (
    SELECT product_id, date_trunc('month', timezone('UTC', order_datetime))::DATE AS month,
        coalesce(sum(round(total_amount::DOUBLE * 100)::BIGINT), 0) AS cents, coalesce(sum(total_quantity), 0) AS units
    FROM shop_orders
    GROUP BY ALL
),
earlier AS (
    SELECT product_id, (month + INTERVAL 1 MONTH)::DATE AS month, cents AS old_cents, units AS old_units FROM sales
),
compared AS (
    SELECT *, coalesce((units - old_units) * round(old_cents / nullif(old_units, 0))::BIGINT, 0) AS volume
    FROM sales
    FULL JOIN earlier USING (product_id, month)
)
SELECT category, month, coalesce(sum(old_cents), 0) / 100 AS previous_revenue,
    coalesce(sum(cents) FILTER (old_cents IS NULL), 0) / 100 AS new_products,
    coalesce(sum(-old_cents) FILTER (cents IS NULL), 0) / 100 AS lost_products,
    sum(volume) / 100 AS volume_effect,
    coalesce(sum(cents - old_cents - volume), 0) / 100 AS price_effect,
    coalesce(sum(cents), 0) / 100 AS revenue
FROM compared
JOIN shop_products USING (product_id)
WHERE month > (SELECT min(month) FROM sales) AND month <= (SELECT max(month) FROM sales)
GROUP BY category, month
