-- Revenue by country, age group and gender, and its share of the country's.
WITH sales AS (
    SELECT country, gender, 2025 - year(birthdate) AS age, known.customer_id AS customer,
        round(total_amount::DOUBLE * 100)::BIGINT AS cents
    FROM shop_orders
    JOIN shop_locations USING (location_id)
    LEFT JOIN shop_customers AS known USING (customer_id)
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
