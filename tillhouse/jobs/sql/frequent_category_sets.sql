-- The sets of categories that at least 5% of the customers have all bought from.
WITH RECURSIVE bought AS (
    SELECT DISTINCT customer_id, category
    FROM shop_orders
    JOIN shop_products USING (product_id)
    WHERE customer_id IS NOT NULL AND category IS NOT NULL
),
common AS (
    SELECT *, count(DISTINCT customer_id) OVER () AS customers
    FROM bought
    QUALIFY 20 * count(*) OVER (PARTITION BY category) >= customers
),
subsets AS (
    SELECT customer_id, customers, [category] AS members FROM common
    UNION ALL
    SELECT customer_id, customers, list_append(members, category)
    FROM subsets
    JOIN common USING (customer_id, customers)
    WHERE category > members[-1]
)
SELECT array_to_string(members, '|') AS categories, len(members)::INT AS set_size, count(*) AS customer_count,
    count(*) / customers AS support
FROM subsets
GROUP BY members, customers
HAVING 20 * count(*) >= customers
