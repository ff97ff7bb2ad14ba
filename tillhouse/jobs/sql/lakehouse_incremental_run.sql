-- The monthly report of all transactions loaded at once.
WITH sales AS (
    SELECT country, address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL AS is_placed,
        CASE WHEN full_name IS NOT NULL AND marital_status IS NOT NULL AND gender IS NOT NULL AND birthdate IS NOT NULL
            THEN (full_name, marital_status, gender, birthdate) END AS customer,
        timezone('UTC', order_datetime)::DATE AS day, round(total_amount::DOUBLE * 100)::BIGINT AS cents
    FROM transactions_raw
),
months AS (
    SELECT country, date_trunc('month', day)::DATE AS month, count(*) AS order_count, sum(cents) AS cents,
        count(DISTINCT customer) FILTER (day(first_day) = 1 AND country IS NOT NULL AND day IS NOT NULL)
            AS new_customers
    FROM (SELECT *, min(day) OVER (PARTITION BY customer) AS first_day FROM sales)
    WHERE is_placed
    GROUP BY ALL
)
SELECT country, month, order_count, new_customers, cents / 100 AS total_revenue,
    round(10000 * (cents - previous) / nullif(previous, 0))::BIGINT / 100 AS revenue_mom_growth
FROM (SELECT *, lag(cents) OVER (PARTITION BY country ORDER BY month NULLS FIRST) AS previous FROM months)
