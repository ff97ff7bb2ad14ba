-- Each country's revenue in every calendar month, against the month before.
WITH sales AS (
    SELECT country, date_trunc('month', timezone('UTC', order_datetime))::DATE AS month,
        round(total_amount::DOUBLE * 100)::BIGINT AS cents
    FROM shop_orders
    JOIN shop_locations USING (location_id)
),
calendar AS (
    SELECT country, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM sales
    GROUP BY country
),
months AS (
    SELECT calendar.country, calendar.month, count(sales.month) AS order_count, coalesce(sum(cents), 0) AS cents
    FROM calendar
    LEFT JOIN sales ON sales.country IS NOT DISTINCT FROM calendar.country AND sales.month = calendar.month
    GROUP BY ALL
)
SELECT country, month, order_count, cents / 100 AS revenue,
    round(10000 * (cents - previous) / nullif(previous, 0))::BIGINT / 100 AS growth_pct
FROM (SELECT *, lag(cents) OVER (PARTITION BY country ORDER BY month) AS previous FROM months)
