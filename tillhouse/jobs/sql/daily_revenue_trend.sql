-- Each country's revenue on every date, in the last seven days and in the month so far.
WITH sales AS (
    SELECT country, timezone('UTC', order_datetime)::DATE AS day,
        sum(round(total_amount::DOUBLE * 100)::BIGINT) AS cents
    FROM shop_orders
    JOIN shop_locations USING (location_id)
    GROUP BY ALL
),
calendar AS (
    SELECT country, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS order_date
    FROM sales
    GROUP BY country
)
SELECT calendar.country, order_date, coalesce(sum(cents) FILTER (day = order_date), 0) / 100 AS revenue,
    coalesce(sum(cents) FILTER (day >= order_date - 6), 0) / 100 AS revenue_7d,
    coalesce(sum(cents) FILTER (day >= date_trunc('month', order_date)), 0) / 100 AS month_to_date
FROM calendar
JOIN sales ON sales.country IS NOT DISTINCT FROM calendar.country AND day <= order_date
GROUP BY ALL
