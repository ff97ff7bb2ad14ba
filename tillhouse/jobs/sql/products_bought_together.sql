-- The pairs of products that share at least two checkouts.
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS checkouts
    FROM (SELECT DISTINCT customer_id, order_datetime, product_id FROM shop_orders)
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
        a.checkouts AS checkouts_a, b.checkouts AS checkouts_b
    FROM items AS a
    JOIN items AS b USING (customer_id, order_datetime)
    WHERE a.product_id < b.product_id
    GROUP BY ALL
)
SELECT *,
    together * (SELECT count(DISTINCT (customer_id, order_datetime)) FROM items) / (checkouts_a * checkouts_b) AS lift
FROM pairs
WHERE together >= 2
