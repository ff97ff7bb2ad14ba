-- The demographic report of all transactions loaded at once.
WITH sales AS (
    SELECT country, gender, 2025 - year(birthdate) AS age, round(total_amount::DOUBLE * 100)::BIGINT AS cents,
        CASE WHEN full_name IS NOT NULL AND marital_status IS NOT NULL AND gender IS NOT NULL AND birthdate IS NOT NULL
            THEN (full_name, marital_status, gender, birthdate) END AS customer
    FROM transactions_raw
    WHERE address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL
),
countries AS (
    SELECT country, sum(cents) AS country_cents FROM sales GROUP BY country
)
SELECT country,
    CASE WHEN age < 18 THEN 'Teens'
        WHEN age < 35 THEN 'Young Adults'
        WHEN age < 50 THEN 'Middle-Aged Adults'
        ELSE 'Senior Adults' END AS age_group,
    gender, count(DISTINCT customer) AS customer_count, count(*) AS order_count, sum(cents) / 100 AS total_revenue,
    round(10000 * sum(cents) / nullif(min(country_cents), 0))::BIGINT / 100 AS revenue_pct_share
FROM sales
JOIN countries USING (country)
WHERE customer IS NOT NULL
GROUP BY ALL
