-- Totals for every subset of category, age group and gender.
WITH sales AS (
    SELECT *,
        CASE WHEN 2025 - year(birthdate) < 18 THEN 'Teens'
            WHEN 2025 - year(birthdate) < 35 THEN 'Young Adults'
            WHEN 2025 - year(birthdate) < 50 THEN 'Middle-Aged Adults'
            ELSE 'Senior Adults' END AS age_group
    FROM shop_orders
    JOIN shop_products USING (product_id)
    JOIN shop_customers USING (customer_id)
)
SELECT grouping(category) = 0 AS by_category, grouping(age_group) = 0 AS by_age_group,
    grouping(gender) = 0 AS by_gender, category, age_group, gender, count(*) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(round(total_amount::DOUBLE * 100)::BIGINT), 0) / 100 AS revenue
FROM sales
GROUP BY CUBE (category, age_group, gender)
HAVING count(*) > 0
